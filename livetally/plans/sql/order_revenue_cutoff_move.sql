-- uses: log_records, triples
WITH moved AS (
    SELECT l_orderkey, o_orderdate, o_shippriority,
        sum(weight * worth) AS new_revenue, sum(weight)::BIGINT AS new_n_live
    FROM all_triples
    WHERE c_mktsegment = 'BUILDING' AND o_orderdate < '1995-03-22' AND l_shipdate > '1995-03-22'
    GROUP BY ALL
    HAVING new_n_live > 0
)
SELECT l_orderkey, o_orderdate, o_shippriority,
    CASE WHEN n_live IS NULL THEN 'insert' WHEN new_n_live IS NULL THEN 'delete'
         ELSE 'update' END AS action,
    revenue AS old_revenue, new_revenue, n_live AS old_n_live, new_n_live
FROM order_revenue FULL JOIN moved USING (l_orderkey, o_orderdate, o_shippriority)
WHERE revenue IS DISTINCT FROM new_revenue OR n_live IS DISTINCT FROM new_n_live
