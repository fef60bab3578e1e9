SELECT * EXCLUDE (unit_count, amount, account_id), CAST(unit_count AS BIGINT) AS unit_count,
       CAST(amount AS DECIMAL(20, 4)) AS amount, CAST(account_id AS VARCHAR) AS account_id
FROM postings
