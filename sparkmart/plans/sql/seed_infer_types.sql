WITH split_lines AS (
    SELECT *,
           regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') AS is_readable,
           [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS f
    FROM csv_lines
    WHERE line_text <> ''
), fields AS (
    SELECT file_name, line_no, len(f) AS n_fields, generate_subscripts(f, 1) AS place,
           unnest(f) AS text
    FROM split_lines
    WHERE is_readable
)
SELECT h.file_name, CAST(h.place AS INTEGER) AS "position", h.text AS column_name,
       count(v.text) AS n_values, CAST(coalesce(max(length(v.text)), 0) AS INTEGER) AS max_length,
       CASE
           WHEN bool_and(regexp_full_match(v.text, '-?[0-9]{1,18}')) THEN 'bigint'
           WHEN bool_and(regexp_full_match(v.text, '-?[0-9]+(\.[0-9]+)?')) THEN 'decimal'
           WHEN bool_and(
               regexp_full_match(v.text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
               AND v.text NOT LIKE '0000%' AND try_cast(v.text AS DATE) IS NOT NULL
           ) THEN 'date'
           WHEN bool_and(lower(v.text) IN ('true', 'false')) THEN 'boolean'
           ELSE 'string'
       END AS inferred_type
FROM (SELECT * FROM fields WHERE line_no = 1) h
LEFT JOIN (SELECT * FROM fields WHERE line_no <> 1 AND text <> '') v
    USING (file_name, n_fields, place)
GROUP BY h.file_name, h.place, h.text
