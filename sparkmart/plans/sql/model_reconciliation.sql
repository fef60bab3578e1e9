WITH models AS (
    SELECT upper(trim(schema_name, ' ')) AS schema_name,
           upper(trim(relation_name, ' ')) AS relation_name, count(*) AS n,
           CASE WHEN min(build_kind) = 'view' THEN 'view' ELSE 'table' END AS wanted
    FROM model_specs
    WHERE schema_name IS NOT NULL
    GROUP BY 1, 2
), built AS (
    SELECT upper(trim(table_schema, ' ')) AS schema_name,
           upper(trim(table_name, ' ')) AS relation_name,
           min(CASE WHEN table_type = 'VIEW' THEN 'view' ELSE 'table' END) AS built_as
    FROM catalog_tables
    WHERE (table_type LIKE '%TABLE%' OR table_type = 'VIEW')
      AND upper(trim(table_schema, ' ')) IN (SELECT schema_name FROM models)
    GROUP BY 1, 2
)
SELECT schema_name, relation_name, coalesce(n, 0) AS n_models, built_as,
       CASE
           WHEN n > 1 THEN 'contested'
           WHEN built_as IS NULL THEN 'unbuilt'
           WHEN n IS NULL AND starts_with(relation_name, 'TMP__') THEN 'leftover'
           WHEN n IS NULL THEN 'orphan'
           WHEN built_as <> wanted THEN 'wrong_kind'
           ELSE 'ok'
       END AS state
FROM models
FULL JOIN built USING (schema_name, relation_name)
