-- Revenue by liveness: orders and line items are held, once, if their last record inserts them.
held_orders AS (
    SELECT o_orderkey, o_custkey, o_orderdate, o_shippriority, max(place) AS last_place
    FROM order_records
    WHERE o_orderdate < '1995-03-15' AND o_custkey IN (SELECT c_custkey FROM live_customers)
    GROUP BY ALL
    HAVING arg_max(weight, place) > 0
),
held_lines AS (
    SELECT l_orderkey, worth
    FROM line_records
    WHERE l_shipdate > '1995-03-15'
    GROUP BY l_orderkey, l_extendedprice, l_discount, l_shipdate, worth
    HAVING arg_max(weight, place) > 0
),
held_revenue AS (
    SELECT l_orderkey, o_orderdate, o_shippriority, sum(worth) AS revenue, count(*) AS n_live
    FROM (
        SELECT * FROM held_orders
        QUALIFY row_number() OVER (PARTITION BY o_orderkey ORDER BY last_place DESC) = 1
    )
    JOIN held_lines ON l_orderkey = o_orderkey
    GROUP BY ALL
)
