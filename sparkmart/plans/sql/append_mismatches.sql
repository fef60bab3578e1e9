WITH cols AS (
    SELECT upper(trim(table_schema, ' ')) AS s, upper(trim(table_name, ' ')) AS n,
           upper(trim(column_name, ' ')) AS name, upper(trim(data_type, ' ')) AS type,
           ordinal_position, character_maximum_length, numeric_precision, numeric_scale
    FROM catalog_columns
), sources AS (
    SELECT request_id, cols.*
    FROM relation_requests
    JOIN cols ON s = upper(trim(schema_name, ' ')) AND n = upper(trim(relation_name, ' '))
    WHERE request_kind = 'append'
), targets AS (
    SELECT request_id, cols.*
    FROM relation_requests
    JOIN cols ON s = upper(trim(to_schema, ' ')) AND n = upper(trim(to_name, ' '))
    WHERE request_kind = 'append'
)
SELECT DISTINCT request_id, ordinal_position, a.name AS source_column, b.name AS target_column,
       CASE
           WHEN a.name IS NULL THEN 'no_source'
           WHEN b.name IS NULL THEN 'no_target'
           WHEN a.name <> b.name THEN 'name'
           WHEN a.type <> b.type THEN 'type'
           WHEN b.character_maximum_length < a.character_maximum_length
             OR b.numeric_precision < a.numeric_precision
             OR b.numeric_scale < a.numeric_scale THEN 'narrower'
       END AS problem
FROM sources a
FULL JOIN targets b USING (request_id, ordinal_position)
WHERE problem IS NOT NULL
  AND request_id IN (SELECT request_id FROM sources INTERSECT SELECT request_id FROM targets)
