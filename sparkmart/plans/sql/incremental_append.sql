WITH marks AS (
    SELECT batch_no, row_number() OVER (ORDER BY batch_no) = 1 AS is_first,
           max(max(updated_at)) OVER (
               ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS high_mark
    FROM postings
    GROUP BY batch_no
)
SELECT postings.*
FROM postings
JOIN marks USING (batch_no)
WHERE is_first OR updated_at > high_mark OR (high_mark IS NULL AND updated_at IS NOT NULL)
