SELECT posting_id, updated_at, count(*) AS n_rows
FROM postings
WHERE posting_id IS NOT NULL AND updated_at IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
