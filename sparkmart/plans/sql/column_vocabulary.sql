SELECT DISTINCT upper(trim(column_name, ' ')) AS column_name,
       upper(trim(data_type, ' ')) AS data_type
FROM catalog_columns
