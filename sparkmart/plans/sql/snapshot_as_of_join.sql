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
SELECT journal_seq, p.account_id, booked_at, amount, valid_from, segment, credit_limit
FROM postings p
LEFT JOIN versions v ON p.account_id = v.account_id AND v.valid_from <= p.booked_at
QUALIFY row_number() OVER (PARTITION BY journal_seq ORDER BY valid_from DESC) = 1
