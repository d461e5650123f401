SELECT 'orders_by_status' AS item, o_orderstatus AS label, count(*)::DOUBLE AS value, 'success' AS status
FROM orders GROUP BY 2
UNION ALL
SELECT 'value_by_month', strftime(o_orderdate, '%Y-%m'), sum(o_totalprice), 'success' FROM orders GROUP BY 2
UNION ALL
(SELECT 'top_nations', n_name, count(*), 'success'
 FROM orders JOIN customer ON o_custkey = c_custkey JOIN nation ON c_nationkey = n_nationkey
 GROUP BY 2 ORDER BY 3 DESC, 2 LIMIT 3)
UNION ALL
SELECT 'broken', NULL, NULL, 'failed'
