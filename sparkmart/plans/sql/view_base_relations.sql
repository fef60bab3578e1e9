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
), fed(s, n, base_schema, base_name, distance) USING KEY (s, n, base_schema, base_name) AS (
    SELECT r.*, 1
    FROM reads r
    ANTI JOIN views v ON v.view_schema = read_schema AND v.view_name = read_name
    UNION ALL
    SELECT DISTINCT view_schema, view_name, f.base_schema, f.base_name, f.distance + 1
    FROM fed f
    JOIN reads ON read_schema = f.s AND read_name = f.n
    ANTI JOIN recurring.fed known
      ON known.s = view_schema AND known.n = view_name
     AND known.base_schema = f.base_schema AND known.base_name = f.base_name
)
SELECT s AS view_schema, n AS view_name, base_schema, base_name, distance FROM fed
