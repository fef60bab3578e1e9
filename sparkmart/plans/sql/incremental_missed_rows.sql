WITH marks AS (
    SELECT batch_no, row_number() OVER (ORDER BY batch_no) = 1 AS is_first,
           max(max(updated_at)) OVER (
               ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS high_mark
    FROM postings
    GROUP BY batch_no
)
SELECT DISTINCT journal_seq, batch_no, posting_id, updated_at, high_mark,
       CASE
           WHEN updated_at IS NULL THEN 'null_cursor'
           WHEN updated_at = high_mark THEN 'tie'
           ELSE 'late'
       END AS reason
FROM postings
JOIN marks USING (batch_no)
WHERE NOT is_first AND (updated_at IS NULL OR updated_at <= high_mark)
