SELECT 'raw.postings' AS source_name, count(*) AS n_rows, 12 AS n_columns, max(updated_at) AS newest
FROM postings
UNION ALL
SELECT 'raw.accounts', count(*), 7, max(updated_at) FROM account_extracts
UNION ALL
SELECT 'raw.branches', count(*), 4, NULL FROM branches
