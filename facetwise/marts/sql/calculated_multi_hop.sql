SELECT c_custkey, count(l_extendedprice) AS line_count, sum(l_extendedprice) AS total_price,
       avg(l_extendedprice) AS avg_price, max(p_size) AS max_part_size,
       count(l_orderkey) / nullif(count(DISTINCT o_orderkey), 0) AS avg_order_size
FROM customer
LEFT JOIN orders ON o_custkey = c_custkey
LEFT JOIN lineitem ON l_orderkey = o_orderkey
LEFT JOIN part ON l_partkey = p_partkey
GROUP BY c_custkey
