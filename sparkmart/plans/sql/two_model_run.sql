SELECT name, table_type, batch_no, count(*) AS n_rows,
       CAST(sum(amount) AS DECIMAL(25, 2)) AS total_amount, count(memo) AS n_memos,
       CAST(coalesce(sum(length(memo)), 0) AS BIGINT) AS memo_chars
FROM (
    SELECT unnest(['base', 'base', 'table_model', 'view_model', 'view_model']) AS name,
           unnest(['table', 'table', 'table', 'view', 'view']) AS table_type, *
    FROM postings
)
GROUP BY ALL
