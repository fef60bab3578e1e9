SELECT *
FROM postings
WHERE posting_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY posting_id ORDER BY batch_no DESC, updated_at DESC NULLS LAST, journal_seq DESC
) = 1
