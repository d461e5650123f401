SELECT l_orderkey AS order_key,
       l_quantity AS quantity,
       CASE l_returnflag WHEN 'A' THEN 'Accepted' WHEN 'R' THEN 'Returned' WHEN 'N' THEN 'N' END AS return_state,
       l_extendedprice * (1 - l_discount) AS net_price,
       CASE WHEN o_orderpriority IS NULL THEN 'unknown'
            WHEN o_orderpriority LIKE '1%' OR o_orderpriority LIKE '2%' THEN 'high'
            ELSE 'normal' END AS urgency
FROM lineitem JOIN orders ON l_orderkey = o_orderkey
WHERE l_quantity BETWEEN 10 AND 40 AND o_orderstatus IN ('O', 'P')
