SELECT *, n_relations * (SELECT count(*) FROM postings) AS n_rows
FROM (VALUES (1, 0, 0), (2, 1, 0), (3, 1, 2), (4, 1, 2), (5, 0, 0), (6, 1, 0))
    AS steps(step, schema_exist, n_relations)
