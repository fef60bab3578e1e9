SELECT row_number() OVER (ORDER BY table_schema, table_name, ordinal_position, column_name)
           AS row_no,
       table_schema, table_name, column_name
FROM column_details
ORDER BY row_no
