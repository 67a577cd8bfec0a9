-- uses: log_records, triples
SELECT l_orderkey, o_orderdate, o_shippriority,
    sum(weight * worth) AS revenue, sum(weight)::BIGINT AS n_live
FROM triples
WHERE cause.arrived_at <= '2024-03-07 12:00:00'
GROUP BY ALL
HAVING n_live > 0
