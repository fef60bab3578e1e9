WITH relations AS (
    SELECT table_schema, table_name FROM catalog_tables
    UNION SELECT table_schema, table_name FROM table_details
    UNION SELECT table_schema, table_name FROM catalog_columns
    UNION SELECT table_schema, table_name FROM column_details
)
SELECT *, 'no_table_row' AS problem
FROM relations ANTI JOIN catalog_tables USING (table_schema, table_name)
UNION
SELECT *, 'no_details_row' FROM relations ANTI JOIN table_details USING (table_schema, table_name)
UNION
SELECT *, 'no_columns' FROM relations ANTI JOIN column_details USING (table_schema, table_name)
UNION
SELECT table_schema, table_name, 'unmatched_columns'
FROM catalog_columns c
FULL JOIN column_details d USING (table_schema, table_name, column_name)
WHERE c.column_name IS NULL OR d.column_name IS NULL
UNION
SELECT table_schema, table_name, 'count_differs'
FROM table_details
LEFT JOIN column_details USING (table_schema, table_name)
GROUP BY table_schema, table_name, column_count
HAVING column_count <> count(column_name)
UNION
SELECT table_schema, table_name, 'database_differs'
FROM catalog_tables t
JOIN catalog_columns c USING (table_schema, table_name)
WHERE (t.table_catalog = c.table_catalog) IS NOT TRUE
