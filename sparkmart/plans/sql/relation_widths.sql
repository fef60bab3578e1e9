SELECT table_schema, table_type, count(*) AS n_relations, max(n_columns) AS most_columns
FROM (SELECT table_schema, table_name, count(*) AS n_columns FROM catalog_columns GROUP BY ALL)
JOIN catalog_tables USING (table_schema, table_name)
GROUP BY ALL
