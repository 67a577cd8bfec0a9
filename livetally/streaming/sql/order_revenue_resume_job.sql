-- uses: feed_records, triples
SELECT 1 AS run_no, l_orderkey, o_orderdate, o_shippriority,
    sum(weight * worth) AS revenue, sum(weight)::BIGINT AS n_live
FROM triples
WHERE cause.delivery <= 6
GROUP BY ALL
HAVING n_live > 0
UNION ALL
SELECT 2, * FROM order_revenue
