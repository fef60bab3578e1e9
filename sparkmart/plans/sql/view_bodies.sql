SELECT table_schema, table_name, regexp_replace(
    regexp_replace(view_definition, '(?s)/\*.*?\*/|--[^\r\n]*', ''),
    '(?i)[^\r\n]*CREATE[^\r\n]+VIEW[^\r\n]+AS',
    ''
) AS body
FROM catalog_views
