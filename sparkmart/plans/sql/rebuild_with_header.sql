SELECT run_no, name, account_id, count(*) AS n_rows, sum(amount)::DECIMAL(25, 2) AS total_amount
FROM postings, (VALUES (1), (2), (3)) runs(run_no), (VALUES ('totals'), ('totals_v')) targets(name)
WHERE run_no > 1 OR batch_no = (SELECT min(batch_no) FROM postings)
GROUP BY ALL
