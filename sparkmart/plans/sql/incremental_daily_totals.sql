WITH current_postings AS (
    SELECT *
    FROM postings
    WHERE posting_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY posting_id ORDER BY updated_at DESC NULLS LAST, journal_seq DESC
    ) = 1
)
SELECT CAST(booked_at AS DATE) AS booked_on, branch_code, count(*) AS n_postings,
       CAST(sum(amount) AS DECIMAL(25, 2)) AS total_amount
FROM current_postings
WHERE status = 'POSTED'
GROUP BY ALL
