WITH facts AS (
    SELECT o_custkey, o_orderdate, c_mktsegment AS segment, r_name AS region, price
    FROM orders
    LEFT JOIN (SELECT l_orderkey, sum(l_extendedprice) AS price FROM lineitem GROUP BY 1) ON l_orderkey = o_orderkey
    LEFT JOIN customer ON c_custkey = o_custkey
    LEFT JOIN nation ON n_nationkey = c_nationkey
    LEFT JOIN region ON r_regionkey = n_regionkey
), kept AS (
    SELECT unnest(['plain', 'aliased', 'commented', 'nested']) AS statement, region AS label, * FROM facts
    UNION ALL SELECT 'dated', region, * FROM facts WHERE o_orderdate >= '1998-01-01'
    UNION ALL SELECT 'sliced', region, * FROM facts WHERE segment <> 'BUILDING'
    UNION ALL SELECT 'last_month', o_custkey::VARCHAR, * FROM facts WHERE strftime(o_orderdate, '%Y-%m') = '2001-02'
)
SELECT statement, label, sum(price) AS revenue, count(DISTINCT o_custkey) AS buyers FROM kept GROUP BY 1, 2
