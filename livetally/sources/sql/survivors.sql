-- The identities in the view that were inserted more often than deleted.
live_customers AS (
    SELECT c_custkey FROM customer_records
    WHERE c_mktsegment = 'BUILDING'
    GROUP BY c_custkey HAVING sum(weight) > 0
),
live_orders AS (
    SELECT o_orderkey, o_custkey, o_orderdate, o_shippriority, sum(weight)::BIGINT AS copies
    FROM order_records
    WHERE o_orderdate < '1995-03-15' AND o_custkey IN (SELECT c_custkey FROM live_customers)
    GROUP BY ALL HAVING sum(weight) > 0
),
live_lines AS (
    SELECT l_orderkey, l_extendedprice, l_discount, l_shipdate, worth,
        sum(weight)::BIGINT AS copies
    FROM line_records
    WHERE l_shipdate > '1995-03-15'
    GROUP BY ALL HAVING sum(weight) > 0
)
