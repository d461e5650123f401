SELECT o_custkey, sum(l_extendedprice) AS price_sum, count(DISTINCT o_orderkey) AS order_count
FROM orders LEFT JOIN lineitem ON l_orderkey = o_orderkey
WHERE o_orderdate >= TIMESTAMP '2001-02-01' AND o_orderdate < TIMESTAMP '2001-03-01'
GROUP BY o_custkey
