-- uses: log_records, triples
SELECT view_id, l_orderkey, o_orderdate, o_shippriority,
    sum(weight * worth) AS revenue, sum(weight)::BIGINT AS n_live
FROM all_triples
JOIN revenue_views ON c_mktsegment = segment AND o_orderdate < cutoff AND l_shipdate > cutoff
GROUP BY ALL
HAVING n_live > 0
