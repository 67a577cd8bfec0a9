-- uses: log_records, triples, survivors
WITH recomputed AS (
    SELECT l_orderkey, o_orderdate, o_shippriority,
        sum(worth) AS recomputed_revenue, count(*) AS recomputed_n_live
    FROM live_orders JOIN live_lines ON l_orderkey = o_orderkey
    GROUP BY ALL
)
SELECT l_orderkey, o_orderdate, o_shippriority, revenue AS maintained_revenue, recomputed_revenue,
    n_live AS maintained_n_live, recomputed_n_live
FROM order_revenue FULL JOIN recomputed USING (l_orderkey, o_orderdate, o_shippriority)
WHERE revenue IS DISTINCT FROM recomputed_revenue OR n_live IS DISTINCT FROM recomputed_n_live
