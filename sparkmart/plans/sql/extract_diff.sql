WITH steps AS (
    SELECT extracted_at AS earlier, lead(extracted_at) OVER (ORDER BY extracted_at) AS later
    FROM (SELECT DISTINCT extracted_at FROM account_extracts)
    QUALIFY later IS NOT NULL
), compared AS (
    SELECT later AS extracted_at, account_id,
           CASE
               WHEN a.account_id IS NULL THEN 'added'
               WHEN b.account_id IS NULL THEN 'removed'
               ELSE 'changed'
           END AS change,
           concat_ws(
               ',',
               CASE WHEN a.holder_name IS DISTINCT FROM b.holder_name THEN 'holder_name' END,
               CASE WHEN a.segment IS DISTINCT FROM b.segment THEN 'segment' END,
               CASE WHEN a.branch_code IS DISTINCT FROM b.branch_code THEN 'branch_code' END,
               CASE WHEN a.credit_limit IS DISTINCT FROM b.credit_limit THEN 'credit_limit' END,
               CASE WHEN a.updated_at IS DISTINCT FROM b.updated_at THEN 'updated_at' END
           ) AS differing
    FROM (SELECT DISTINCT * FROM account_extracts JOIN steps ON extracted_at = earlier) a
    FULL JOIN (SELECT DISTINCT * FROM account_extracts JOIN steps ON extracted_at = later) b
        USING (later, account_id)
)
SELECT extracted_at, account_id, change,
       CASE WHEN change = 'changed' THEN differing END AS changed_columns
FROM compared
WHERE change <> 'changed' OR differing <> ''
