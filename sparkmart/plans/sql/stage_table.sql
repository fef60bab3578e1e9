SELECT account_id, branch_code, count(*) AS n_rows,
       CAST(sum(amount) AS DECIMAL(25, 2)) AS total_amount,
       CAST(sum(count(*)) OVER (PARTITION BY account_id) AS BIGINT) AS account_rows,
       CAST(sum(count(*)) OVER (PARTITION BY branch_code) AS BIGINT) AS branch_rows
FROM (SELECT DISTINCT * FROM postings)
GROUP BY account_id, branch_code
