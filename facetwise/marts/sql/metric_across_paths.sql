WITH facts AS (
    SELECT c_mktsegment, c_custkey, c_acctbal FROM customer
    UNION ALL BY NAME
    SELECT c_mktsegment, o_orderkey, o_totalprice FROM customer JOIN orders ON o_custkey = c_custkey
    UNION ALL BY NAME
    SELECT c_mktsegment, l_quantity, l_partkey
    FROM customer JOIN orders ON o_custkey = c_custkey JOIN lineitem ON l_orderkey = o_orderkey
    UNION ALL BY NAME
    SELECT c_mktsegment, event_id FROM customer JOIN events ON user_id = c_custkey
)
SELECT c_mktsegment, count(c_custkey) AS customers, sum(c_acctbal) AS total_balance,
       count(o_orderkey) AS order_count, avg(o_totalprice) AS avg_order_total, sum(l_quantity) AS total_quantity,
       count(DISTINCT l_partkey) AS distinct_parts, count(event_id) AS event_count
FROM facts GROUP BY c_mktsegment
