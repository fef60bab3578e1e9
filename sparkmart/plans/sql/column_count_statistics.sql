SELECT table_schema AS schema_name, table_name AS relation_name, table_definer AS owner,
       'Column Count' AS statistic, column_count AS value
FROM table_details
