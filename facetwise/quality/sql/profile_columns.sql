WITH cells AS (
    SELECT 'customer' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM customer) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'orders' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM orders) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'lineitem' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM lineitem) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'part' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM part) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'supplier' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM supplier) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, ordinal_position::INT AS "position",
       CASE c.data_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                        ELSE lower(c.data_type) END AS data_type,
       count(cells.column_name) AS row_count, row_count - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count, row_count > 0 AND row_count = distinct_count AS is_unique
FROM information_schema.columns c LEFT JOIN cells USING (table_name, column_name)
WHERE table_name IN ('customer', 'orders', 'lineitem', 'part', 'supplier')
GROUP BY 1, 2, 3, 4
