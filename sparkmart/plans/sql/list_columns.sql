SELECT request_id,
       CAST(row_number() OVER (
           PARTITION BY request_id
           ORDER BY ordinal_position, table_schema, table_name, c.column_name
       ) AS INTEGER) AS "position",
       trim(c.column_name, ' ') AS name, trim(data_type, ' ') AS type, character_maximum_length,
       numeric_precision, numeric_scale
FROM relation_requests
JOIN catalog_columns c ON upper(trim(relation_name, ' ')) = upper(trim(table_name, ' '))
WHERE request_kind = 'describe'
  AND coalesce(upper(trim(schema_name, ' ')), '') IN ('', upper(trim(table_schema, ' ')))
