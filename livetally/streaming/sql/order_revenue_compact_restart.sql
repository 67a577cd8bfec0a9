-- uses: log_records, triples
SELECT l_orderkey, o_orderdate, o_shippriority,
    sum(weight * worth) AS revenue, sum(weight)::BIGINT AS n_live,
    sum(if(cause.arrived_at < '2024-03-08', weight * worth, 0)) AS base_revenue
FROM triples
GROUP BY ALL
HAVING n_live > 0
