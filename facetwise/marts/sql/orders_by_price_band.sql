SELECT band, low::DOUBLE AS low, high::DOUBLE AS high, count(*) AS order_count,
       count(DISTINCT o_custkey) AS customers, sum(o_totalprice) AS total_price
FROM orders
JOIN (VALUES (1, NULL, 10000), (2, 10000, 50000), (3, 50000, 150000), (4, 150000, 400000), (5, 400000, NULL))
     bands (band, low, high)
  ON (low IS NULL OR o_totalprice >= low) AND (high IS NULL OR o_totalprice < high)
GROUP BY 1, 2, 3
