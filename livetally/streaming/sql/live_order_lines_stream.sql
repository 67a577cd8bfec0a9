-- uses: log_records, triples
SELECT l_orderkey, o_orderdate, o_shippriority, l_extendedprice, l_discount, l_shipdate,
    sum(weight)::BIGINT AS net, worth AS line_revenue
FROM triples
GROUP BY ALL
HAVING net != 0
