SELECT table_catalog, table_schema, table_name, table_type, column_name, ordinal_position
FROM catalog_columns
JOIN catalog_tables USING (table_catalog, table_schema, table_name)
