SELECT trim(table_catalog, ' ') AS table_database, trim(table_schema, ' ') AS table_schema,
       trim(table_name, ' ') AS table_name,
       CASE WHEN table_type = 'VIEW' THEN 'view' ELSE 'table' END AS table_type,
       table_text AS table_comment, table_definer AS table_owner,
       'File Type' AS "stats:file_type:label",
       'Type of file' AS "stats:file_type:description",
       file_type AS "stats:file_type:value",
       CAST(file_type IS NOT NULL AS INTEGER) AS "stats:file_type:include",
       'System Table Name' AS "stats:system_table_name:label",
       'A 10-character name that is generated by the system automatically when not defined'
           AS "stats:system_table_name:description",
       system_table_name AS "stats:system_table_name:value",
       CAST(system_table_name IS NOT NULL AS INTEGER) AS "stats:system_table_name:include",
       'Column Count' AS "stats:column_count:label",
       'Number of columns in the table' AS "stats:column_count:description",
       column_count AS "stats:column_count:value",
       CAST(column_count IS NOT NULL AS INTEGER) AS "stats:column_count:include",
       'Last Altered Timestamp' AS "stats:last_altered_timestamp:label",
       'Last time table was modified' AS "stats:last_altered_timestamp:description",
       last_altered_timestamp AS "stats:last_altered_timestamp:value",
       CAST(last_altered_timestamp IS NOT NULL AS INTEGER)
           AS "stats:last_altered_timestamp:include",
       lower(trim(column_name, ' ')) AS column_name, d.ordinal_position AS column_index,
       d.data_type AS column_type, CAST(NULL AS VARCHAR) AS column_comment,
       trim(system_column_name, ' ') AS system_column_name
FROM catalog_tables
JOIN table_details USING (table_schema, table_name)
JOIN catalog_columns USING (table_catalog, table_schema, table_name)
JOIN column_details d USING (table_schema, table_name, column_name)
WHERE (table_type LIKE '%TABLE%' OR table_type = 'VIEW')
  AND upper(trim(table_schema, ' ')) IN (SELECT upper(trim(schema_name, ' ')) FROM model_specs)
