WITH cells (source, name, value) AS (
    SELECT 'region', 'r_regionkey', r_regionkey FROM region
    UNION ALL SELECT 'nation', 'n_nationkey', n_nationkey FROM nation
    UNION ALL SELECT 'nation', 'n_regionkey', n_regionkey FROM nation
    UNION ALL SELECT 'customer', 'c_custkey', c_custkey FROM customer
    UNION ALL SELECT 'customer', 'c_nationkey', c_nationkey FROM customer
    UNION ALL SELECT 'supplier', 's_suppkey', s_suppkey FROM supplier
    UNION ALL SELECT 'supplier', 's_nationkey', s_nationkey FROM supplier
    UNION ALL SELECT 'part', 'p_partkey', p_partkey FROM part
    UNION ALL SELECT 'part', 'p_size', p_size FROM part
    UNION ALL SELECT 'orders', 'o_orderkey', o_orderkey FROM orders
    UNION ALL SELECT 'orders', 'o_custkey', o_custkey FROM orders
    UNION ALL SELECT 'lineitem', 'l_orderkey', l_orderkey FROM lineitem
    UNION ALL SELECT 'lineitem', 'l_partkey', l_partkey FROM lineitem
    UNION ALL SELECT 'lineitem', 'l_suppkey', l_suppkey FROM lineitem
    UNION ALL SELECT 'lineitem', 'l_linenumber', l_linenumber FROM lineitem
), profiles AS (
    SELECT source, name, count(*) AS total, count(value) AS filled, count(DISTINCT value) AS different
    FROM cells GROUP BY 1, 2
), held AS (
    SELECT DISTINCT * FROM cells
), common AS (
    SELECT a.name AS child_column, b.name AS parent_column, count(*) AS shared
    FROM held a JOIN held b ON a.value = b.value AND a.source <> b.source GROUP BY 1, 2
)
SELECT child.source AS child_table, child_column, parent.source AS parent_table, parent_column,
       shared / child.different AS containment, shared / parent.different AS coverage,
       if(child.filled = child.different, 'ONE_TO_ONE', 'MANY_TO_ONE') AS join_type,
       split_part(child_column, '_', 2) = split_part(parent_column, '_', 2) AS name_match,
       row_number() OVER (PARTITION BY child_column
                          ORDER BY name_match DESC, coverage DESC, parent_table, parent_column)::INT AS rank
FROM common JOIN profiles child ON child.name = child_column JOIN profiles parent ON parent.name = parent_column
WHERE parent.total = parent.different AND containment >= 0.95
