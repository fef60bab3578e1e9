WITH taken AS (
    SELECT request_id, new_type, c.*,
           upper(trim(r.column_name, ' ')) = upper(trim(c.column_name, ' ')) AS is_retyped
    FROM relation_requests r
    JOIN catalog_columns c
      ON upper(trim(schema_name, ' ')) = upper(trim(table_schema, ' '))
     AND upper(trim(relation_name, ' ')) = upper(trim(table_name, ' '))
    WHERE request_kind = 'retype' AND new_type IS NOT NULL
)
SELECT request_id,
       CAST(row_number() OVER (
           PARTITION BY request_id
           ORDER BY is_retyped, ordinal_position, table_schema, table_name, taken.column_name
       ) AS INTEGER) AS "position",
       trim(column_name, ' ') AS column_name, ordinal_position AS old_position,
       CASE WHEN is_retyped THEN new_type ELSE trim(data_type, ' ') END AS data_type
FROM taken
WHERE request_id IN (SELECT request_id FROM taken WHERE is_retyped)
