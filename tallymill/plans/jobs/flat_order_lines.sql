SELECT l_orderkey AS order_id, l_linenumber AS line_no, c_name AS customer, r_name AS region,
       p_type AS category, if(isnan(net), NULL, net) AS sales, o_orderdate::DATE AS order_date
FROM (SELECT *, l_extendedprice * (1 - l_discount) AS net FROM lineitem)
LEFT JOIN orders ON o_orderkey = l_orderkey
LEFT JOIN customer ON c_custkey = o_custkey
LEFT JOIN nation ON n_nationkey = c_nationkey
LEFT JOIN region ON r_regionkey = n_regionkey
LEFT JOIN part ON p_partkey = l_partkey
