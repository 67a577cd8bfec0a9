-- uses: log_records, triples
SELECT
    row_number() OVER (ORDER BY revenue DESC, o_orderdate, l_orderkey, o_shippriority)::INT AS place,
    *
FROM order_revenue
QUALIFY place <= 10
