WITH sizes AS (SELECT batch_no, count(*) AS n_rows FROM postings GROUP BY batch_no)
SELECT 'any_undated' AS guard, *
FROM sizes
WHERE EXISTS (SELECT 1 FROM account_extracts WHERE updated_at IS NULL)
UNION ALL
SELECT 'none_undated' AS guard, *
FROM sizes
WHERE NOT EXISTS (SELECT 1 FROM account_extracts WHERE updated_at IS NULL)
UNION ALL
SELECT 'any_future' AS guard, *
FROM sizes
WHERE EXISTS (SELECT 1 FROM account_extracts WHERE updated_at > extracted_at)
UNION ALL
SELECT 'none_future' AS guard, *
FROM sizes
WHERE NOT EXISTS (SELECT 1 FROM account_extracts WHERE updated_at > extracted_at)
