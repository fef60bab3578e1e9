SELECT status, count(*) AS n_rows
FROM postings
WHERE status NOT IN ('POSTED', 'PENDING', 'REVERSED')
GROUP BY status
