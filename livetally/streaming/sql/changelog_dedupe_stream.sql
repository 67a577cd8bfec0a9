-- uses: log_records
SELECT change_id, arrived_at, l_orderkey, l_extendedprice, l_discount, l_shipdate, weight
FROM line_records
