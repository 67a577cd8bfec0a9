-- uses: log_records, triples
SELECT n_nationkey, n_name, r_name, date_trunc('month', o_orderdate)::DATE AS order_month,
    sum(weight * worth) AS revenue, sum(weight)::BIGINT AS n_live
FROM triples
JOIN nation ON n_nationkey = c_nationkey
LEFT JOIN region ON r_regionkey = n_regionkey
GROUP BY ALL
HAVING n_live > 0
