WITH versions AS (
    SELECT *, updated_at AS valid_from
    FROM (SELECT DISTINCT * FROM account_extracts) a
    WHERE updated_at IS NOT NULL AND NOT EXISTS (
        SELECT 1
        FROM account_extracts earlier
        WHERE earlier.account_id = a.account_id
          AND earlier.extracted_at < a.extracted_at
          AND earlier.updated_at >= a.updated_at
    )
)
SELECT account_id, holder_name, segment, branch_code, credit_limit, valid_from,
       lead(valid_from) OVER (PARTITION BY account_id ORDER BY valid_from) AS valid_to
FROM versions
