WITH families(name, family, digits) AS (
    VALUES ('SMALLINT', 'number', 4.5), ('INT', 'number', 9.5), ('INTEGER', 'number', 9.5),
           ('BIGINT', 'number', 18.5), ('DECIMAL', 'number', NULL), ('NUMERIC', 'number', NULL),
           ('CHAR', 'text', NULL), ('CHARACTER', 'text', NULL), ('CHARACTER VARYING', 'text', NULL),
           ('CHARACTER LARGE OBJECT', 'text', NULL), ('VARCHAR', 'text', NULL)
), changes AS (
    SELECT request_id, trim(data_type, ' ') AS old_type, new_type, character_maximum_length,
           numeric_precision, coalesce(numeric_scale, 0) AS old_scale,
           upper(trim(split_part(new_type, '(', 1), ' ')) AS new_name,
           try_cast(regexp_extract(new_type, '\( *([0-9]+)', 1) AS INTEGER) AS new_size,
           coalesce(try_cast(regexp_extract(new_type, ', *([0-9]+)', 1) AS INTEGER), 0) AS new_scale
    FROM relation_requests r
    JOIN catalog_columns c
      ON upper(trim(schema_name, ' ')) = upper(trim(table_schema, ' '))
     AND upper(trim(relation_name, ' ')) = upper(trim(table_name, ' '))
     AND upper(trim(r.column_name, ' ')) = upper(trim(c.column_name, ' '))
    WHERE request_kind = 'retype' AND new_type IS NOT NULL
)
SELECT request_id, old_type, new_type,
       CASE
           WHEN coalesce(a.family, upper(old_type)) <> coalesce(b.family, new_name) THEN 'converts'
           WHEN new_name IN ('BOOLEAN', 'DATE', 'DOUBLE', 'DOUBLE PRECISION', 'REAL') THEN 'none'
           WHEN a.family IS NULL AND new_scale >= old_scale
            AND new_size >= coalesce(character_maximum_length, numeric_precision) THEN 'none'
           WHEN a.family = 'text' AND new_size >= character_maximum_length THEN 'none'
           WHEN a.family = 'number'
            AND coalesce(b.digits, new_size - new_scale)
                >= coalesce(a.digits, numeric_precision - old_scale)
            AND if(b.digits IS NULL, new_scale, 0) >= if(a.digits IS NULL, old_scale, 0) THEN 'none'
           ELSE 'narrows'
       END AS risk
FROM changes
LEFT JOIN families a ON a.name = upper(old_type)
LEFT JOIN families b ON b.name = new_name
