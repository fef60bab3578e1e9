WITH extracts AS (
    SELECT extracted_at, lead(extracted_at) OVER (ORDER BY extracted_at) AS next_extract
    FROM (SELECT DISTINCT extracted_at FROM account_extracts)
), marked AS (
    SELECT *,
           extracted_at IS DISTINCT FROM lag(next_extract) OVER account
           OR segment IS DISTINCT FROM lag(segment) OVER account
           OR branch_code IS DISTINCT FROM lag(branch_code) OVER account
           OR credit_limit IS DISTINCT FROM lag(credit_limit) OVER account AS opens
    FROM (SELECT DISTINCT * FROM account_extracts) JOIN extracts USING (extracted_at)
    WINDOW account AS (PARTITION BY account_id ORDER BY extracted_at)
), versioned AS (
    SELECT *, count_if(opens) OVER (PARTITION BY account_id ORDER BY extracted_at) AS version
    FROM marked
)
SELECT account_id, holder_name, segment, branch_code, credit_limit, extracted_at AS valid_from,
       first(next_extract) OVER (PARTITION BY account_id, version ORDER BY extracted_at DESC)
           AS valid_to
FROM versioned
QUALIFY opens
