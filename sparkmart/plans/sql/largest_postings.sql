SELECT journal_seq, posting_id, account_id, amount
FROM postings
ORDER BY amount DESC NULLS LAST, journal_seq
FETCH FIRST 100 ROWS ONLY
