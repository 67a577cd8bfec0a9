-- uses: log_records
SELECT cause.source AS source, cause.id AS change_id,
    o_orderkey, o_custkey, o_orderdate, o_shippriority, sum(pair_weight)::BIGINT AS weight
FROM (
    SELECT o.*, c.weight * o.weight AS pair_weight, greatest(c.place, o.place) AS cause
    FROM customer_records AS c JOIN order_records AS o ON o_custkey = c_custkey
    WHERE c_mktsegment = 'BUILDING' AND o_orderdate < '1995-03-15'
)
GROUP BY ALL
HAVING sum(pair_weight) != 0
