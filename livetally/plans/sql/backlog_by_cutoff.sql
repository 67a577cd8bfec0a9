-- uses: log_records, triples
SELECT c_mktsegment, cutoff, sum(amount) AS revenue, sum(net)::BIGINT AS n_live
FROM (
    SELECT c_mktsegment, o_orderdate, l_shipdate, sum(weight * worth) AS amount, sum(weight) AS net
    FROM all_triples
    GROUP BY ALL
)
JOIN (SELECT DISTINCT o_orderdate AS cutoff FROM order_records)
    ON o_orderdate < cutoff AND l_shipdate > cutoff
GROUP BY ALL
HAVING n_live > 0
