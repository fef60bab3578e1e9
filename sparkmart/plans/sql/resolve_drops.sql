WITH kinds AS (
    SELECT upper(trim(table_schema, ' ')) AS s, upper(trim(table_name, ' ')) AS n,
           min(CASE
               WHEN table_type LIKE '%TABLE%' THEN 'table'
               WHEN table_type = 'VIEW' THEN 'view'
           END) AS kind
    FROM catalog_tables
    GROUP BY ALL
)
SELECT request_id, upper(trim(schema_name, ' ')) AS schema_name,
       upper(trim(relation_name, ' ')) AS relation_name, coalesce(kind, 'none') AS drop_as
FROM relation_requests
LEFT JOIN kinds ON s = upper(trim(schema_name, ' ')) AND n = upper(trim(relation_name, ' '))
WHERE request_kind = 'drop'
