WITH views AS (
    SELECT upper(trim(table_schema, ' ')) AS view_schema, upper(trim(table_name, ' ')) AS view_name,
           regexp_replace(view_definition, '(?s)/\*.*?\*/|--[^\r\n]*|''[^'']*''', ' ', 'g') AS code
    FROM catalog_views
), reads AS (
    SELECT DISTINCT view_schema, view_name, upper(split_part(name, '.', 1)) AS read_schema,
           upper(split_part(name, '.', 2)) AS read_name
    FROM (
        SELECT *, unnest(regexp_extract_all(
            code,
            '(?:^|[^\pL\p{Nd}_])(?i:FROM|JOIN)[\s\pZ]+([\pL\p{Nd}_]+\.[\pL\p{Nd}_]+)',
            1
        )) AS name
        FROM views
    )
)
SELECT *, NOT EXISTS (
    SELECT 1
    FROM catalog_tables
    WHERE upper(trim(table_schema, ' ')) = read_schema AND upper(trim(table_name, ' ')) = read_name
) AS is_missing
FROM reads
