WITH sales AS (
    SELECT c_mktsegment AS segment, date_trunc('month', o_orderdate)::DATE AS month, o_totalprice
    FROM orders LEFT JOIN customer ON o_custkey = c_custkey
), calendar AS (
    SELECT segment, unnest(generate_series(DATE '1995-01-01', DATE '2001-12-01', INTERVAL 1 MONTH))::DATE AS month
    FROM (SELECT DISTINCT segment FROM sales)
), monthly AS (
    SELECT c.segment, c.month, coalesce(sum(o_totalprice), 0) AS revenue
    FROM calendar c LEFT JOIN sales s ON s.segment IS NOT DISTINCT FROM c.segment AND s.month = c.month
    GROUP BY 1, 2
)
SELECT *, lag(revenue, 1) OVER series AS previous_month, lag(revenue, 12) OVER series AS previous_year,
       revenue / nullif(previous_month, 0) AS month_ratio, revenue / nullif(previous_year, 0) AS year_ratio
FROM monthly
WINDOW series AS (PARTITION BY segment ORDER BY month)
