SELECT journal_seq, posting_id, updated_at, max(updated_at) OVER () AS newest
FROM postings
QUALIFY updated_at >= newest - INTERVAL 72 HOUR
