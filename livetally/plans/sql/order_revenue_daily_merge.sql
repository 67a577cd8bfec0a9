-- uses: log_records, triples
WITH totals AS (
    SELECT merge_day, l_orderkey, o_orderdate, o_shippriority,
        if(sum(weight) > 0, sum(weight * worth), 0) AS revenue,
        greatest(sum(weight), 0)::BIGINT AS n_live
    FROM triples
    JOIN (SELECT DISTINCT arrived_at::DATE AS merge_day FROM records)
        ON cause.arrived_at::DATE <= merge_day
    GROUP BY ALL
)
SELECT merge_day, l_orderkey, o_orderdate, o_shippriority,
    CASE WHEN n_live = 0 THEN 'delete' WHEN lag(n_live, 1, 0) OVER days = 0 THEN 'insert'
         ELSE 'update' END AS action,
    revenue, n_live
FROM totals
WINDOW days AS (PARTITION BY l_orderkey, o_orderdate, o_shippriority ORDER BY merge_day)
QUALIFY n_live != lag(n_live, 1, 0) OVER days OR revenue != lag(revenue, 1, 0) OVER days
