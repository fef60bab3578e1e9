SELECT table_schema, table_name, column_name, trim(data_type, ' ') AS data_type
FROM catalog_columns
WHERE data_type LIKE '%LARGE OBJECT%'
   OR trim(data_type, ' ') = 'TIME'
   OR (trim(data_type, ' ') IN ('DECIMAL', 'NUMERIC') AND numeric_precision IS NULL)
