SELECT table_schema, table_name,
       CASE WHEN table_type LIKE '%TABLE%' THEN 'table' WHEN table_type = 'VIEW' THEN 'view' END
           AS kind,
       CASE WHEN table_catalog IS NULL THEN 0 ELSE 1 END AS has_database
FROM catalog_tables
