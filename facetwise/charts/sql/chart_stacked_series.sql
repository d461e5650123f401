WITH points AS (
    SELECT date_trunc('month', o_orderdate)::DATE AS x, o_orderpriority AS color, coalesce(sum(o_totalprice), 0) AS y
    FROM orders WHERE o_orderdate IS NOT NULL GROUP BY 1, 2
)
SELECT x, color, y,
       coalesce(sum(y) OVER (PARTITION BY x, y < 0 ORDER BY color NULLS LAST
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS y_start,
       y_start + y AS y_end,
       abs(y) / nullif(sum(abs(y)) OVER (PARTITION BY x), 0) AS share
FROM points
