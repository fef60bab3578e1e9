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
), ranked(s, n, level) USING KEY (s, n) AS (
    SELECT DISTINCT view_schema, view_name, CAST(NULL AS INTEGER) FROM views
    UNION ALL
    SELECT pending.s, pending.n, coalesce(max(source.level), 0) + 1
    FROM recurring.ranked pending
    LEFT JOIN reads ON view_schema = pending.s AND view_name = pending.n
    LEFT JOIN recurring.ranked source ON read_schema = source.s AND read_name = source.n
    WHERE pending.level IS NULL
    GROUP BY pending.s, pending.n
    HAVING count(source.n) = count(source.level)
)
SELECT s AS view_schema, n AS view_name, level FROM ranked
