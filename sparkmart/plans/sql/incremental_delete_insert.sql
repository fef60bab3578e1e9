SELECT *
FROM postings
WHERE posting_id IS NOT NULL
QUALIFY batch_no = max(batch_no) OVER (PARTITION BY posting_id)
