WITH cleaned AS (
    SELECT DISTINCT journal_seq, amount, memo, nullif(upper(trim(branch_code, ' ')), '') AS branch,
           nullif(lower(trim(status, ' ')), '') AS state, nullif(trim(memo, ' '), '') AS note
    FROM postings
)
SELECT journal_seq, 'ledger' AS source_system, branch, state, note, branch || ':' || state AS tag,
       CASE WHEN amount > 0 THEN 'debit' WHEN amount < 0 THEN 'credit' END AS side,
       CAST(note IS NOT NULL AS INTEGER) AS has_note
FROM cleaned
WHERE state IN ('posted', 'pending') OR contains(memo, '50%')
