-- uses: log_records, survivors
SELECT l_orderkey, o_custkey, o_orderdate, o_shippriority, l_extendedprice, l_discount, l_shipdate,
    live_lines.copies, worth AS line_revenue
FROM live_orders JOIN live_lines ON l_orderkey = o_orderkey
