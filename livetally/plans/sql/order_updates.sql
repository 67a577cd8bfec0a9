-- uses: log_records
SELECT change_id AS delete_id, later.change_id AS insert_id, o_orderkey,
    o_custkey AS old_custkey, later.o_custkey AS new_custkey,
    o_orderdate AS old_orderdate, later.o_orderdate AS new_orderdate,
    o_shippriority AS old_shippriority, later.o_shippriority AS new_shippriority,
    CASE WHEN old_custkey != new_custkey THEN 'moved'
         WHEN old_orderdate = new_orderdate AND old_shippriority = new_shippriority THEN 'same'
         ELSE 'regrouped' END AS kind
FROM (
    SELECT *, lead(o) OVER (PARTITION BY o_orderkey ORDER BY change_id) AS later
    FROM order_records AS o
)
WHERE weight < 0 AND later.weight > 0
