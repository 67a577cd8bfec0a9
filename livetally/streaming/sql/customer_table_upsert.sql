SELECT c_custkey, c_name, c_address, c_nationkey, c_phone, c_acctbal, c_mktsegment, c_comment,
    change_id
FROM customer_log
WHERE c_custkey IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY c_custkey ORDER BY change_id DESC) = 1
    AND op IS DISTINCT FROM 'DELETE'
