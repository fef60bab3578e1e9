WITH relations AS (
    SELECT table_schema, table_name,
           list_sort(list(DISTINCT upper(trim(column_name, ' ')))) AS names
    FROM catalog_columns
    GROUP BY ALL
)
SELECT table_schema, table_name, first(table_schema) OVER in_order AS first_schema,
       first(table_name) OVER in_order AS first_name, CAST(len(names) AS INTEGER) AS n_columns,
       count(*) OVER (PARTITION BY names) AS n_relations
FROM relations
WHERE len(names) >= 5
WINDOW in_order AS (PARTITION BY names ORDER BY table_schema, table_name)
QUALIFY n_relations > 1
