SELECT week::DATE AS week, sum(sum(o_totalprice)) OVER (ORDER BY week) AS revenue
FROM generate_series(DATE '1995-01-02', DATE '2001-12-31', INTERVAL 7 DAY) calendar (week)
LEFT JOIN orders ON date_trunc('week', o_orderdate) = week
GROUP BY week
