SELECT request_id, count(s.schema_name) AS schema_exist
FROM relation_requests r
LEFT JOIN catalog_schemas s ON upper(trim(r.schema_name, ' ')) = upper(trim(s.schema_name, ' '))
WHERE request_kind IN ('create_schema', 'drop_schema')
GROUP BY request_id
