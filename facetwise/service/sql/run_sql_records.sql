WITH delivered AS (
    SELECT o_orderkey, c_name, o_orderstatus, o_totalprice, o_orderdate::DATE AS order_date
    FROM orders LEFT JOIN customer ON o_custkey = c_custkey
    ORDER BY o_totalprice DESC NULLS LAST, o_orderkey LIMIT 1000
)
SELECT row_number() OVER (ORDER BY o_totalprice DESC NULLS LAST, o_orderkey)::INT AS "position",
       o_orderkey, c_name, order_date, to_json(delivered)::VARCHAR AS record, count(*) OVER () AS total_rows
FROM delivered
