WITH facts AS (
    SELECT strftime(o_orderdate, '%Y-%m') AS month, 'orders' AS channel, o_totalprice AS amount FROM orders
    UNION ALL SELECT strftime(l_shipdate, '%Y-%m'), 'lines', l_extendedprice FROM lineitem WHERE l_returnflag = 'R'
    UNION ALL SELECT strftime(l_shipdate, '%Y-%m'), 'lines', l_extendedprice FROM lineitem WHERE l_linestatus = 'F'
)
SELECT month, channel, count(*) AS all_facts, sum(amount) AS all_amount,
       count(DISTINCT amount) AS distinct_facts, sum(DISTINCT amount) AS distinct_amount
FROM facts WHERE month BETWEEN '2000-07' AND '2001-06' AND amount IS NOT NULL
GROUP BY month, channel
