SELECT journal_seq, posting_id, amount, booked_at, updated_at
FROM postings
WHERE batch_no = (SELECT min(batch_no) FROM postings)
UNION ALL
SELECT journal_seq, posting_id, amount, updated_at, booked_at FROM postings
