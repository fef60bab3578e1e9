SELECT *, CAST(date_trunc('month', booked_at) AS DATE) AS booked_month
FROM postings
WHERE posting_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY posting_id ORDER BY updated_at DESC NULLS LAST, journal_seq DESC
) = 1
