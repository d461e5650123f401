WITH levelled AS (
    SELECT *, unnest(['total', 'region', 'nation', 'segment', 'region_segment']) AS level
    FROM orders
    LEFT JOIN customer ON o_custkey = c_custkey
    LEFT JOIN nation ON c_nationkey = n_nationkey
    LEFT JOIN region ON n_regionkey = r_regionkey
)
SELECT level,
       CASE WHEN level IN ('region', 'nation', 'region_segment') THEN r_name END AS region,
       CASE WHEN level = 'nation' THEN n_name END AS nation,
       CASE WHEN level IN ('segment', 'region_segment') THEN c_mktsegment END AS segment,
       count(*) AS order_count, count(DISTINCT o_custkey) AS customers, sum(o_totalprice) AS total_price
FROM levelled GROUP BY 1, 2, 3, 4
