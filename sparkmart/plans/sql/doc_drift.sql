WITH compared(model_id, column_name, wanted, stored) AS (
    SELECT model_id, upper(trim(entry.name, ' ')), nullif(trim(entry.short_description, ' '), ''),
           nullif(trim(column_text, ' '), '')
    FROM (SELECT *, unnest(column_docs) AS entry FROM model_specs)
    JOIN column_details
      ON upper(trim(schema_name, ' ')) = upper(trim(table_schema, ' '))
     AND upper(trim(relation_name, ' ')) = upper(trim(table_name, ' '))
     AND upper(trim(entry.name, ' ')) = upper(trim(column_name, ' '))
    UNION
    SELECT model_id, NULL, nullif(trim(meta.short_description, ' '), ''),
           nullif(trim(table_text, ' '), '')
    FROM model_specs
    JOIN table_details
      ON upper(trim(schema_name, ' ')) = upper(trim(table_schema, ' '))
     AND upper(trim(relation_name, ' ')) = upper(trim(table_name, ' '))
)
SELECT * FROM compared WHERE wanted IS NOT NULL AND wanted IS DISTINCT FROM stored
