WITH current_postings AS (
    SELECT *
    FROM postings
    WHERE posting_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY posting_id ORDER BY updated_at DESC NULLS LAST, journal_seq DESC
    ) = 1
), accounts AS (
    SELECT account_id, segment
    FROM account_extracts
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY extracted_at DESC) = 1
)
SELECT territory, segment, CAST(date_trunc('month', booked_at) AS DATE) AS booked_month,
       count(*) AS n_postings, count(DISTINCT p.account_id) AS n_accounts,
       CAST(sum(amount) AS DECIMAL(25, 2)) AS total_amount
FROM current_postings p
LEFT JOIN accounts USING (account_id)
LEFT JOIN branches USING (branch_code)
WHERE status = 'POSTED'
GROUP BY ALL
