WITH split_lines AS (
    SELECT *,
           regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') AS is_readable,
           [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS f
    FROM csv_lines
    WHERE line_text <> ''
), records AS (
    SELECT *,
           CASE
               WHEN NOT is_readable THEN 'quoting'
               WHEN len(f) <> 7 THEN 'field_count'
               WHEN NOT regexp_full_match(f[1], '[0-9]{0,18}') THEN 'budget_id'
               WHEN f[3] <> '' AND (
                   NOT regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   OR f[3] LIKE '0000%' OR try_cast(f[3] AS DATE) IS NULL
               ) THEN 'period_start'
               WHEN NOT regexp_full_match(f[4], '(-?[0-9]{1,13}(\.[0-9]{1,2})?)?') THEN 'amount'
               WHEN lower(f[5]) NOT IN ('', 'true', 'false') THEN 'approved'
           END AS reason
    FROM split_lines
    WHERE line_no <> 1
)
SELECT file_name, try_cast(f[1] AS BIGINT) AS budget_id, nullif(f[2], '') AS branch_code,
       try_cast(f[3] AS DATE) AS period_start, try_cast(f[4] AS DECIMAL(15, 2)) AS amount,
       try_cast(f[5] AS BOOLEAN) AS approved, nullif(f[6], '') AS cost_center,
       nullif(f[7], '') AS note
FROM records
WHERE file_name NOT IN (SELECT file_name FROM records WHERE reason IS NOT NULL)
