SELECT 'value_date' AS column_name, journal_seq, value_date AS bad_value
FROM postings
WHERE value_date IS NOT NULL AND (
    NOT regexp_full_match(value_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    OR value_date LIKE '0000%' OR try_cast(value_date AS DATE) IS NULL
)
UNION
SELECT 'unit_count', journal_seq, CAST(unit_count AS VARCHAR)
FROM postings
WHERE unit_count NOT BETWEEN -32768 AND 32767
UNION
SELECT 'memo', journal_seq, memo FROM postings WHERE length(memo) > 100
