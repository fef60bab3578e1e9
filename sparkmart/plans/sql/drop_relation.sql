SELECT *,
       (n_relations - 1) * (SELECT count(*) FROM postings) + (SELECT count(*) FROM branches)
           AS n_rows
FROM (VALUES (1, 'none', 3), (2, 'view', 2), (3, 'table', 1), (4, 'none', 1))
    AS steps(step, dropped, n_relations)
