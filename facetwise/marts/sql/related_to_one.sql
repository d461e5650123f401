SELECT l_orderkey, l_linenumber, l_suppkey, c_name AS customer_name, home.n_name AS customer_nation,
       r_name AS customer_region, origin.n_name AS supplier_nation
FROM lineitem
LEFT JOIN orders ON l_orderkey = o_orderkey
LEFT JOIN customer ON o_custkey = c_custkey
LEFT JOIN nation home ON c_nationkey = home.n_nationkey
LEFT JOIN region ON home.n_regionkey = r_regionkey
LEFT JOIN supplier ON l_suppkey = s_suppkey
LEFT JOIN nation origin ON s_nationkey = origin.n_nationkey
