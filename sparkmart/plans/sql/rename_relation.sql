SELECT unnest(['base', 'new_table', 'new_view']) AS name, unnest(['home', 'home', 'away']) AS place,
       unnest(['table', 'table', 'view']) AS table_type,
       unnest([NULL, 'kept', 'kept']) AS table_comment, *
FROM (
    SELECT batch_no, count(*) AS n_rows, CAST(sum(amount) AS DECIMAL(25, 2)) AS total_amount
    FROM postings
    GROUP BY batch_no
)
