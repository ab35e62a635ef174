-- Each order line with all its dimensions.
SELECT l_orderkey, l_linenumber, l_quantity, l_extendedprice, o_orderpriority, c_mktsegment, n_name, r_name, p_brand,
       p_type, s_name, floor((epoch_us(l_shipdate) - epoch_us(o_orderdate)) / 86400000000)::INTEGER AS shipping_days
FROM lineitem
JOIN orders ON l_orderkey = o_orderkey
JOIN customer ON o_custkey = c_custkey
JOIN nation ON c_nationkey = n_nationkey
JOIN region ON n_regionkey = r_regionkey
JOIN part ON l_partkey = p_partkey
JOIN supplier ON l_suppkey = s_suppkey
