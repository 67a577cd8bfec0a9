-- uses: feed_records, triples
SELECT cause.source AS source, cause.id AS line_id, l_orderkey, o_orderdate, o_shippriority,
    revenue, format(
    'RealTimeResult(isValid=true, l_orderkey={}, o_orderdate={}, o_shippriority={}, revenue={})',
    l_orderkey, o_orderdate, o_shippriority, revenue::VARCHAR
) AS result_line
FROM order_revenue_steps
