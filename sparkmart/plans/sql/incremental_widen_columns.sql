WITH runs AS (
    SELECT batch_no,
           CAST(greatest(40, max(max(length(memo))) OVER so_far) AS INTEGER) AS memo_bound,
           CAST(sum(count(*)) OVER so_far AS BIGINT) AS n_rows,
           CAST(coalesce(sum(sum(length(memo))) OVER so_far, 0) AS BIGINT) AS memo_chars,
           max(max(updated_at)) OVER so_far AS newest
    FROM postings
    GROUP BY batch_no
    WINDOW so_far AS (ORDER BY batch_no)
)
SELECT batch_no, memo_bound,
       memo_bound > lag(memo_bound, 1, 40) OVER (ORDER BY batch_no) AS widened,
       n_rows, memo_chars, newest
FROM runs
