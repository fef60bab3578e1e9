SELECT CAST(updated_at AS DATE) AS updated_on, territory, count(*) AS n_entries,
       CAST(sum(amount) AS DECIMAL(25, 2)) AS total_amount, max(updated_at) AS newest
FROM (SELECT DISTINCT * FROM postings)
LEFT JOIN branches USING (branch_code)
WHERE updated_at IS NOT NULL
GROUP BY ALL
