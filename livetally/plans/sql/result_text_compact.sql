-- uses: feed_records, triples
SELECT l_orderkey, o_orderdate, o_shippriority, sum(revenue_step) AS revenue, count(*) AS n_updates
FROM order_revenue_steps
GROUP BY ALL
