WITH supplier_lines AS (
    SELECT l_suppkey AS id, count(*) AS value FROM lineitem WHERE l_suppkey IS NOT NULL GROUP BY 1
), busy_suppliers AS (
    SELECT * FROM supplier_lines QUALIFY value > avg(value) OVER ()
), steps AS (
    SELECT 0 AS step, * FROM supplier_lines
    UNION ALL SELECT 1, * FROM busy_suppliers
    UNION ALL SELECT 2, s_nationkey, sum(value)::BIGINT
              FROM busy_suppliers LEFT JOIN supplier ON s_suppkey = id GROUP BY s_nationkey
)
SELECT step, row_number() OVER (PARTITION BY step ORDER BY value DESC, id NULLS LAST)::INT AS "position", id, value
FROM steps
QUALIFY "position" <= 500
