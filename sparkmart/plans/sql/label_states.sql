SELECT table_schema, table_name, nullif(trim(table_text, ' '), '') AS label,
       table_text IS NULL AS is_unset, coalesce(trim(table_text, ' ') = '', false) AS is_blank
FROM table_details
