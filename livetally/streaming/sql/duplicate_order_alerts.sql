-- uses: log_records
SELECT change_id, arrived_at, o_orderkey, o_custkey, o_orderdate, o_shippriority,
    sum(weight) OVER (PARTITION BY o_orderkey ORDER BY arrived_at, change_id)::BIGINT AS live_count
FROM order_records
QUALIFY weight > 0 AND live_count > 1
