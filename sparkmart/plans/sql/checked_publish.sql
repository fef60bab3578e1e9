WITH checked AS (
    SELECT journal_seq, amount, concat_ws(
        ',',
        CASE WHEN posting_id IS NULL OR account_id IS NULL OR amount IS NULL THEN 'not_null' END,
        CASE WHEN posting_id IS NOT NULL AND updated_at IS NOT NULL
              AND count(*) OVER (PARTITION BY posting_id, updated_at) > 1 THEN 'unique' END,
        CASE WHEN status NOT IN ('POSTED', 'PENDING', 'REVERSED') THEN 'accepted_values' END,
        CASE WHEN account_id NOT IN (SELECT account_id FROM account_extracts)
              AND account_id IS NOT NULL THEN 'relationships' END
    ) AS failed
    FROM (SELECT DISTINCT * FROM postings)
)
SELECT journal_seq, amount,
       CASE WHEN failed = '' THEN 'published' ELSE 'quarantine' END AS destination,
       nullif(failed, '') AS failed_checks
FROM checked
