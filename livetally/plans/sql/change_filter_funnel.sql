WITH log_rows AS (
    SELECT 'customer_log' AS source, change_id, op,
        c_custkey IS NULL OR c_mktsegment IS NULL AS unusable, c_mktsegment = 'BUILDING' AS passes
    FROM customer_log
    UNION ALL
    SELECT 'order_log', change_id, op,
        o_orderkey IS NULL OR o_custkey IS NULL OR o_orderdate IS NULL OR o_shippriority IS NULL,
        o_orderdate < '1995-03-15'
    FROM order_log
    UNION ALL
    SELECT 'lineitem_log', change_id, op,
        l_orderkey IS NULL OR l_extendedprice IS NULL OR l_discount IS NULL OR l_shipdate IS NULL,
        l_shipdate > '1995-03-15'
    FROM lineitem_log
),
fates AS (
    SELECT source, op, CASE
        WHEN row_number() OVER (PARTITION BY source, change_id) > 1 THEN 'repeat'
        WHEN unusable THEN 'unusable'
        WHEN NOT passes THEN 'filtered'
        WHEN op = 'DELETE' THEN 'delete'
        ELSE 'insert' END AS fate
    FROM log_rows
)
SELECT source, count(fate) AS n_rows,
    count(*) FILTER (fate = 'repeat') AS n_repeats,
    count(*) FILTER (fate = 'unusable') AS n_unusable,
    count(*) FILTER (fate = 'filtered') AS n_filtered,
    count(*) FILTER (fate = 'delete') AS n_deletes,
    count(*) FILTER (fate = 'insert') AS n_inserts,
    count(*) FILTER (fate = 'insert' AND op != 'INSERT') AS n_odd_ops
FROM (VALUES ('customer_log'), ('order_log'), ('lineitem_log')) AS logs (source)
LEFT JOIN fates USING (source)
GROUP BY source
