-- uses: log_records
SELECT l_orderkey, l_extendedprice, l_discount, l_shipdate,
    sum(weight)::BIGINT AS net, max(change_id) AS last_change_id
FROM line_records
GROUP BY ALL
HAVING net != 0
