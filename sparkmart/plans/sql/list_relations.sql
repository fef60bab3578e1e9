SELECT lower(trim(table_catalog, ' ')) AS "database", lower(trim(table_name, ' ')) AS name,
       lower(trim(table_schema, ' ')) AS "schema",
       CASE WHEN table_type = 'VIEW' THEN 'view' ELSE 'table' END AS table_type
FROM catalog_tables
WHERE (table_type LIKE '%TABLE%' OR table_type = 'VIEW')
  AND upper(trim(table_schema, ' ')) IN (SELECT upper(trim(schema_name, ' ')) FROM model_specs)
