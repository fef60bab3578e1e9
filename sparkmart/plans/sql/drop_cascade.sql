WITH RECURSIVE views AS (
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
), broken(s, n, distance) USING KEY (s, n) AS (
    SELECT DISTINCT upper(trim(schema_name, ' ')), upper(trim(relation_name, ' ')), 0
    FROM relation_requests
    WHERE request_kind = 'drop'
    UNION ALL
    SELECT DISTINCT view_schema, view_name, b.distance + 1
    FROM broken b
    JOIN reads ON read_schema = b.s AND read_name = b.n
    ANTI JOIN recurring.broken known ON known.s = view_schema AND known.n = view_name
)
SELECT s AS view_schema, n AS view_name, distance FROM broken WHERE distance > 0
