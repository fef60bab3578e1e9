SELECT table_schema, table_name, upper(name) AS lookup_name,
       lower(trim(table_catalog, ' ') || '.' || name) AS display_name
FROM (SELECT *, trim(table_schema, ' ') || '.' || trim(table_name, ' ') AS name FROM catalog_tables)
