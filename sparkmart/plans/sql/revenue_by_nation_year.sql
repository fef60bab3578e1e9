SELECT n_name, CAST(year(o_orderdate) AS INTEGER) AS order_year, count(*) AS n_orders,
       sum(o_totalprice) AS revenue
FROM orders
JOIN customer ON o_custkey = c_custkey
JOIN nation ON c_nationkey = n_nationkey
GROUP BY ALL
