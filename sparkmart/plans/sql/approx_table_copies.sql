WITH names AS (
    SELECT *, count(*) OVER (PARTITION BY table_schema, table_name) AS size
    FROM (
        SELECT DISTINCT table_schema, table_name, upper(trim(column_name, ' ')) AS name
        FROM catalog_columns
    )
    QUALIFY size >= 5
)
SELECT a.table_schema AS schema_a, a.table_name AS name_a, b.table_schema AS schema_b,
       b.table_name AS name_b, CAST(count(*) AS INTEGER) AS n_shared,
       CAST(a.size + b.size - count(*) AS INTEGER) AS n_union
FROM names a
JOIN names b USING (name)
WHERE (a.table_schema, a.table_name) < (b.table_schema, b.table_name)
GROUP BY 1, 2, 3, 4, a.size, b.size
HAVING 5 * n_shared >= 4 * n_union
