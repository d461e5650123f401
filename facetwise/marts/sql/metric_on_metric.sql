WITH monthly AS (
    SELECT o_orderpriority, year(o_orderdate)::INT AS year, month(o_orderdate), sum(o_totalprice) AS revenue
    FROM orders WHERE o_orderdate IS NOT NULL GROUP BY 1, 2, 3
)
SELECT o_orderpriority, year, count(*)::INT AS months,
       avg(revenue) AS mean_revenue, min(revenue) AS min_revenue, max(revenue) AS max_revenue
FROM monthly GROUP BY 1, 2
