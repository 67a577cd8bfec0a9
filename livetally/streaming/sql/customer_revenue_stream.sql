-- uses: log_records, triples
SELECT c_custkey, count(*) AS n_orders, sum(total) AS revenue, max(total) AS max_order_revenue
FROM (
    SELECT c_custkey, l_orderkey, sum(weight * worth) AS total
    FROM triples
    GROUP BY ALL
    HAVING sum(weight) > 0
)
GROUP BY ALL
