SELECT c_custkey,
       coalesce(list(o_orderkey ORDER BY o_orderdate DESC NULLS LAST, o_orderkey)
                FILTER (o_orderkey IS NOT NULL), [])[1:3] AS order_keys,
       first(o_totalprice ORDER BY o_orderdate DESC NULLS LAST, o_orderkey) AS latest_total
FROM customer LEFT JOIN orders ON o_custkey = c_custkey
GROUP BY c_custkey
