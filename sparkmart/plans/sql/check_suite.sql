WITH counts(check_name, n_failures) AS (
    SELECT 'not_null_journal_seq', count(*) FROM postings WHERE journal_seq IS NULL
    UNION ALL
    SELECT 'not_null_posting_id', count(*) FROM postings WHERE posting_id IS NULL
    UNION ALL
    SELECT 'unique_journal_seq', count(*)
    FROM (SELECT 1 FROM postings GROUP BY journal_seq HAVING count(journal_seq) > 1)
    UNION ALL
    SELECT 'unique_branch_code', count(*)
    FROM (SELECT 1 FROM branches GROUP BY branch_code HAVING count(branch_code) > 1)
    UNION ALL
    SELECT 'accepted_values_status', count(DISTINCT status)
    FROM postings
    WHERE status NOT IN ('POSTED', 'PENDING', 'REVERSED')
    UNION ALL
    SELECT 'accepted_values_segment', count(DISTINCT segment)
    FROM account_extracts
    WHERE segment NOT IN ('RETAIL', 'TRADE', 'CORPORATE', 'PUBLIC', 'INTERNAL')
    UNION ALL
    SELECT 'relationships_account_id', count(account_id)
    FROM postings ANTI JOIN account_extracts USING (account_id)
    UNION ALL
    SELECT 'relationships_branch_code', count(branch_code)
    FROM postings ANTI JOIN branches USING (branch_code)
)
SELECT *, CASE WHEN n_failures = 0 THEN 'pass' ELSE 'fail' END AS outcome FROM counts
