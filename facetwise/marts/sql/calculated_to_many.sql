SELECT o_orderkey, count(l_linenumber) AS line_count, sum(l_quantity) AS total_quantity,
       avg(l_extendedprice) AS avg_price, min(l_shipdate) AS first_ship, max(l_discount) AS max_discount,
       count(l_linenumber) > 1 AS is_large
FROM orders LEFT JOIN lineitem ON l_orderkey = o_orderkey
GROUP BY o_orderkey
