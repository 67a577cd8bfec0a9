-- uses: log_records, triples
SELECT cause.source AS source, cause.id AS change_id, l_orderkey, o_orderdate, o_shippriority,
    l_extendedprice, l_discount, l_shipdate, sum(weight)::BIGINT AS weight, worth AS line_revenue
FROM triples
GROUP BY ALL
HAVING sum(weight) != 0
