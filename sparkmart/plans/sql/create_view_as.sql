SELECT territory, status, count(*) AS n_rows, CAST(sum(amount) AS DECIMAL(25, 2)) AS total_amount
FROM postings
LEFT JOIN branches USING (branch_code)
GROUP BY ALL
