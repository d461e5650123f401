WITH grouped AS (
    SELECT 'total' AS level, NULL AS priority, o_custkey, o_orderdate::DATE AS day FROM orders
    UNION ALL SELECT 'priority', o_orderpriority, o_custkey, o_orderdate::DATE FROM orders
), daily AS (
    SELECT level, priority, day, count(DISTINCT o_custkey) AS customers,
           count(DISTINCT o_custkey) FILTER (day = first_day) AS new_customers
    FROM (
        SELECT *, min(day) OVER (PARTITION BY level, priority, o_custkey) AS first_day
        FROM grouped WHERE day BETWEEN '1995-02-01' AND '2001-08-31'
    )
    GROUP BY ALL
), calendar AS (
    SELECT level, priority, unnest(generate_series(DATE '1995-02-01', DATE '2001-08-31', INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT level, priority FROM grouped UNION SELECT 'total', NULL)
)
SELECT c.level, c.priority, c.day, coalesce(d.customers, 0) AS customers, coalesce(d.new_customers, 0) AS new_customers,
       (sum(coalesce(d.new_customers, 0)) OVER (PARTITION BY c.level, c.priority ORDER BY c.day))::BIGINT AS customers_to_date
FROM calendar c LEFT JOIN daily d ON c.level = d.level AND c.priority IS NOT DISTINCT FROM d.priority AND c.day = d.day
