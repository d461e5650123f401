SELECT r_name AS region, date_trunc('month', o_orderdate)::DATE AS month,
       sum(l_extendedprice * (1 - l_discount)) AS revenue, count(DISTINCT o_orderkey) AS order_count
FROM orders
LEFT JOIN lineitem ON l_orderkey = o_orderkey
LEFT JOIN customer ON o_custkey = c_custkey
LEFT JOIN nation ON c_nationkey = n_nationkey
LEFT JOIN region ON n_regionkey = r_regionkey
GROUP BY 1, 2
