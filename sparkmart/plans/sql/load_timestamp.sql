SELECT batch_no, count(*) AS n_rows, CAST(1 AS BIGINT) AS n_stamps,
       CAST(rank() OVER (ORDER BY batch_no) AS INTEGER) AS load_rank
FROM postings
GROUP BY batch_no
