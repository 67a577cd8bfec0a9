-- uses: feed_records, triples
SELECT *, format(
    'RealTimeResult(isValid=true, l_orderkey={}, o_orderdate={}, o_shippriority={}, revenue={})',
    l_orderkey, o_orderdate, o_shippriority, revenue::VARCHAR
) AS result_line
FROM order_revenue
