WITH kinds AS (
    SELECT upper(trim(table_schema, ' ')) AS s, upper(trim(table_name, ' ')) AS n,
           min(CASE
               WHEN table_type LIKE '%TABLE%' THEN 'table'
               WHEN table_type = 'VIEW' THEN 'view'
           END) AS kind
    FROM catalog_tables
    GROUP BY ALL
), heads(head) AS (
    VALUES (
        '(?i)^(?:\s|/\*(?:[^*]|\*+[^*/])*\*+/|--[^\r\n]*[\r\n])*'
        || 'CREATE (?:OR REPLACE )?VIEW [^\s(]+\s*(\([^)]*\)\s*)?\bAS\b\s*'
    )
), queries AS (
    SELECT upper(trim(table_schema, ' ')) AS s, upper(trim(table_name, ' ')) AS n,
           rtrim(table_schema, ' ') AS stored_schema, rtrim(table_name, ' ') AS stored_name,
           regexp_extract(view_definition, head, 1) AS column_list,
           regexp_replace(view_definition, head, '') AS query
    FROM catalog_views, heads
    QUALIFY row_number() OVER (PARTITION BY s, n ORDER BY table_schema, table_name) = 1
), renames AS (
    SELECT request_id, s, n, coalesce(upper(trim(to_schema, ' ')), s) AS new_schema,
           upper(trim(to_name, ' ')) AS new_name
    FROM relation_requests
    JOIN kinds ON s = upper(trim(schema_name, ' ')) AND n = upper(trim(relation_name, ' '))
    WHERE request_kind = 'rename' AND kind = 'view' AND trim(to_name, ' ') <> ''
)
SELECT request_id,
       CASE WHEN regexp_matches(query, '\S') THEN format(
           'CREATE VIEW "{}"."{}" {}AS {}',
           replace(if(new_schema IN ('', s), stored_schema, new_schema), '"', '""'),
           replace(new_name, '"', '""'), column_list, query
       ) END AS create_statement,
       CASE WHEN create_statement IS NOT NULL THEN format(
           'DROP VIEW "{}"."{}"', replace(stored_schema, '"', '""'), replace(stored_name, '"', '""')
       ) END AS drop_statement
FROM renames
LEFT JOIN queries USING (s, n)
WHERE NOT EXISTS (SELECT 1 FROM kinds k WHERE k.s = new_schema AND k.n = new_name)
