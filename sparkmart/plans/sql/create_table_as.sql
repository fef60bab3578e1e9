SELECT o_orderkey, o_custkey, o_orderdate, count(*) AS n_lines, sum(l_extendedprice) AS gross,
       max(l_shipdate) AS last_shipped
FROM lineitem
JOIN orders ON l_orderkey = o_orderkey
GROUP BY ALL
