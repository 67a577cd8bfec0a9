-- uses: log_records, triples
SELECT l_orderkey, o_orderdate, o_shippriority, max(cause).source AS source,
    max(cause).id AS change_id, max(cause).arrived_at AS ended_at,
    false AS live, 0::DECIMAL(38, 2) AS revenue
FROM order_revenue_steps
ANTI JOIN order_revenue USING (l_orderkey, o_orderdate, o_shippriority)
WHERE n_live <= 0 AND n_live - live_step > 0
GROUP BY l_orderkey, o_orderdate, o_shippriority
