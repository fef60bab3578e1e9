WITH versions AS (
    SELECT *, updated_at AS valid_from
    FROM account_extracts
    WHERE updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id, updated_at ORDER BY extracted_at) = 1
)
SELECT account_id, holder_name, segment, branch_code, credit_limit, valid_from,
       lead(valid_from) OVER (PARTITION BY account_id ORDER BY valid_from) AS valid_to
FROM versions
