WITH lists AS (
    SELECT table_schema, table_name, list({
        'column_name': lower(trim(column_name, ' ')),
        'column_index': ordinal_position,
        'column_type': trim(data_type, ' ')
    } ORDER BY ordinal_position, column_name) AS entries
    FROM column_details
    GROUP BY ALL
)
SELECT table_schema, table_name,
       CASE WHEN table_type = 'VIEW' THEN 'view' ELSE 'table' END AS table_type,
       table_text AS table_comment, coalesce(entries, []) AS column_list
FROM catalog_tables
LEFT JOIN table_details USING (table_schema, table_name)
LEFT JOIN lists USING (table_schema, table_name)
WHERE table_type LIKE '%TABLE%' OR table_type = 'VIEW'
