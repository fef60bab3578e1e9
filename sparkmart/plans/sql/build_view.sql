SELECT *, 'view' AS table_type
FROM account_extracts
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY extracted_at DESC) = 1
