WITH described(query_name, names) AS (
    SELECT 'all', list(column_name) FROM (DESCRIBE SELECT * FROM postings)
    UNION ALL
    SELECT 'joined', list(column_name)
    FROM (
        DESCRIBE SELECT p.posting_id, b.*, p.amount AS Net
        FROM postings p JOIN branches b ON p.branch_code = b.branch_code
    )
    UNION ALL
    SELECT 'empty', ['batch_no', 'n_rows']
)
SELECT query_name, CAST(generate_subscripts(names, 1) AS INTEGER) AS "position",
       unnest(names) AS name
FROM described
