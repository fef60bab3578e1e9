WITH kinds AS (
    SELECT upper(trim(table_schema, ' ')) AS s, upper(trim(table_name, ' ')) AS n,
           min(CASE
               WHEN table_type LIKE '%TABLE%' THEN 'table'
               WHEN table_type = 'VIEW' THEN 'view'
           END) AS kind
    FROM catalog_tables
    GROUP BY ALL
), renames AS (
    SELECT request_id, coalesce(kind, 'none') AS source_type,
           CASE kind
               WHEN 'table' THEN s
               WHEN 'view' THEN coalesce(upper(trim(to_schema, ' ')), s)
           END AS new_schema,
           CASE WHEN kind IS NOT NULL THEN upper(trim(to_name, ' ')) END AS new_name
    FROM relation_requests
    LEFT JOIN kinds ON s = upper(trim(schema_name, ' ')) AND n = upper(trim(relation_name, ' '))
    WHERE request_kind = 'rename'
)
SELECT renames.*, n IS NOT NULL AS target_taken
FROM renames
LEFT JOIN kinds ON s = new_schema AND n = new_name
