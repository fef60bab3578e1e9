SELECT table_schema, table_name, column_name, d.ordinal_position, c.data_type AS standard_type,
       c.table_catalog, table_type
FROM column_details d
LEFT JOIN catalog_columns c USING (table_schema, table_name, column_name)
LEFT JOIN catalog_tables USING (table_schema, table_name)
