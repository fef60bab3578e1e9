SELECT table_schema, table_name,
       CASE
           WHEN table_type LIKE '%TABLE%' THEN 'table'
           WHEN table_type = 'VIEW' THEN 'view'
           ELSE 'none'
       END AS drop_as,
       min(request_id) AS request_id
FROM catalog_tables
JOIN relation_requests ON upper(trim(table_schema, ' ')) = upper(trim(schema_name, ' '))
WHERE request_kind = 'drop_schema'
GROUP BY ALL
