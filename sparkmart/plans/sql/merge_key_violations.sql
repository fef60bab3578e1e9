SELECT batch_no, posting_id,
       CASE WHEN posting_id IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS problem,
       count(*) AS n_rows
FROM postings
GROUP BY batch_no, posting_id
HAVING posting_id IS NULL OR count(*) > 1
