-- Each usable log record once, with its weight and its place in the order of arrival.
customer_records AS (
    SELECT DISTINCT *, if(op = 'DELETE', -1, 1) AS weight,
        {arrived_at: arrived_at, rank: 0, id: change_id, source: 'customer_log',
         op: if(op = 'DELETE', 'DELETE', 'INSERT')} AS place
    FROM customer_log
    WHERE c_custkey IS NOT NULL AND c_mktsegment IS NOT NULL
),
order_records AS (
    SELECT DISTINCT *, if(op = 'DELETE', -1, 1) AS weight,
        {arrived_at: arrived_at, rank: 1, id: change_id, source: 'order_log',
         op: if(op = 'DELETE', 'DELETE', 'INSERT')} AS place
    FROM order_log
    WHERE o_orderkey IS NOT NULL AND o_custkey IS NOT NULL
        AND o_orderdate IS NOT NULL AND o_shippriority IS NOT NULL
),
line_records AS (
    SELECT DISTINCT *, if(op = 'DELETE', -1, 1) AS weight,
        {arrived_at: arrived_at, rank: 2, id: change_id, source: 'lineitem_log',
         op: if(op = 'DELETE', 'DELETE', 'INSERT')} AS place,
        round(l_extendedprice::DECIMAL(20, 2) * (1 - l_discount), 2)::DECIMAL(38, 2) AS worth
    FROM lineitem_log
    WHERE l_orderkey IS NOT NULL AND l_extendedprice IS NOT NULL
        AND l_discount IS NOT NULL AND l_shipdate IS NOT NULL
),
-- The records of all three logs, with each identity as text.
records AS (
    SELECT place.source AS source, change_id, arrived_at, weight, c_custkey AS row_key,
        NULL AS parent_source, NULL::BIGINT AS parent_key,
        concat_ws('|', c_custkey, c_mktsegment) AS row_text
    FROM customer_records
    UNION ALL
    SELECT place.source, change_id, arrived_at, weight, o_orderkey, 'customer_log', o_custkey,
        concat_ws('|', o_orderkey, o_custkey, o_orderdate, o_shippriority)
    FROM order_records
    UNION ALL
    SELECT place.source, change_id, arrived_at, weight, l_orderkey, 'order_log', l_orderkey,
        concat_ws('|', l_orderkey, l_extendedprice, l_discount, l_shipdate)
    FROM line_records
)
