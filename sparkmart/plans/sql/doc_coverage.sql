WITH relations AS (
    SELECT upper(trim(table_schema, ' ')) AS schema_name, count(*) AS n,
           count(*) FILTER (trim(table_text, ' ') <> '') AS labelled
    FROM table_details
    GROUP BY ALL
), cols AS (
    SELECT upper(trim(table_schema, ' ')) AS schema_name, count(*) AS n,
           count(*) FILTER (trim(column_text, ' ') <> '') AS labelled
    FROM column_details
    GROUP BY ALL
)
SELECT schema_name, coalesce(r.n, 0) AS n_relations,
       coalesce(r.labelled, 0) AS n_labelled_relations,
       coalesce(c.n, 0) AS n_columns, coalesce(c.labelled, 0) AS n_labelled_columns,
       c.labelled / c.n AS column_share
FROM relations r
FULL JOIN cols c USING (schema_name)
