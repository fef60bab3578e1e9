WITH versions AS (
    SELECT *, extracted_at AS valid_from
    FROM (SELECT DISTINCT * FROM account_extracts)
    WINDOW account AS (PARTITION BY account_id ORDER BY extracted_at)
    QUALIFY row_number() OVER account = 1
         OR segment IS DISTINCT FROM lag(segment) OVER account
         OR branch_code IS DISTINCT FROM lag(branch_code) OVER account
         OR credit_limit IS DISTINCT FROM lag(credit_limit) OVER account
)
SELECT account_id, holder_name, segment, branch_code, credit_limit, valid_from,
       lead(valid_from) OVER (PARTITION BY account_id ORDER BY valid_from) AS valid_to
FROM versions
