SELECT DISTINCT trim(schema_name, ' ') AS "schema" FROM catalog_schemas
