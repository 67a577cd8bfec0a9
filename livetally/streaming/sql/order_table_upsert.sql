SELECT o_orderkey, o_custkey, o_orderstatus, o_totalprice, o_orderdate, o_orderpriority, o_clerk,
    o_shippriority, o_comment, change_id
FROM order_log
WHERE o_orderkey IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY o_orderkey ORDER BY change_id DESC) = 1
    AND op IS DISTINCT FROM 'DELETE'
