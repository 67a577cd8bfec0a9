-- uses: log_records, triples
WITH reported AS (
    SELECT l_orderkey, o_orderdate, o_shippriority,
        sum(weight * worth) AS reported_revenue, sum(weight)::BIGINT AS reported_n_live
    FROM triples
    WHERE cause.arrived_at < '2024-03-08'
    GROUP BY ALL
    HAVING reported_n_live > 0
),
restated AS (
    SELECT l_orderkey, o_orderdate, o_shippriority,
        sum(weight * worth) AS restated_revenue, sum(weight)::BIGINT AS restated_n_live
    FROM triples
    WHERE least(c.arrived_at, c.changed_at) < '2024-03-08'
        AND least(o.arrived_at, o.changed_at) < '2024-03-08'
        AND least(l.arrived_at, l.changed_at) < '2024-03-08'
    GROUP BY ALL
    HAVING restated_n_live > 0
)
SELECT l_orderkey, o_orderdate, o_shippriority,
    reported_revenue, restated_revenue, reported_n_live, restated_n_live
FROM reported FULL JOIN restated USING (l_orderkey, o_orderdate, o_shippriority)
WHERE reported_revenue IS DISTINCT FROM restated_revenue
    OR reported_n_live IS DISTINCT FROM restated_n_live
