SELECT c_custkey,
       abs(c_acctbal) AS bal_abs, ceil(c_acctbal) AS bal_ceil, floor(c_acctbal) AS bal_floor,
       round(c_acctbal) AS bal_round, sign(c_acctbal)::DOUBLE AS bal_sign, cbrt(c_acctbal) AS bal_cbrt,
       ln(CASE WHEN c_acctbal > 0 THEN c_acctbal END) AS bal_ln,
       log10(CASE WHEN c_acctbal > 0 THEN c_acctbal END) AS bal_log10,
       exp(c_acctbal / 1000) AS bal_exp,
       length(c_name) AS name_length,
       array_to_string(list_reverse(string_split(c_name, '')), '') AS name_reversed
FROM customer
