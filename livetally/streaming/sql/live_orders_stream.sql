-- uses: log_records
SELECT o_orderkey, o_custkey, o_orderdate, o_shippriority, sum(c.weight * o.weight)::BIGINT AS net
FROM customer_records AS c JOIN order_records AS o ON o_custkey = c_custkey
WHERE c_mktsegment = 'BUILDING' AND o_orderdate < '1995-03-15'
GROUP BY ALL
HAVING net != 0
