-- uses: feed_records
WITH customers AS (SELECT * FROM customer_records WHERE c_mktsegment = 'BUILDING'),
orders AS (SELECT * FROM order_records WHERE o_orderdate < '1995-03-15'),
lines AS (SELECT * FROM line_records WHERE l_shipdate > '1995-03-15'),
-- Every line with each order key that it could affect.
moments AS (
    SELECT c.place, o_orderkey AS key FROM customers AS c JOIN orders ON o_custkey = c_custkey
    UNION SELECT place, o_orderkey FROM orders
    UNION SELECT place, l_orderkey FROM lines WHERE l_orderkey IN (SELECT o_orderkey FROM orders)
),
held_orders AS (
    SELECT m.place, key, o_custkey, o_orderdate, o_shippriority, max(o.place) AS since
    FROM moments AS m JOIN orders AS o ON o_orderkey = key AND o.place <= m.place
    GROUP BY ALL
    HAVING arg_max(weight, o.place) > 0
),
live_orders AS (
    SELECT place, key, count(*) AS n_orders, max(since) = place AS just_inserted,
        arg_max({day: o_orderdate, priority: o_shippriority}, since) AS newest
    FROM (
        SELECT h.* FROM held_orders AS h
        JOIN customers AS c ON c_custkey = o_custkey AND c.place <= h.place
        GROUP BY ALL
        HAVING sum(weight) > 0
    )
    GROUP BY place, key
),
held_lines AS (
    SELECT place, key, count(*) AS n_lines, sum(worth) AS total
    FROM (
        SELECT m.place, key, l_extendedprice, l_discount, l_shipdate, worth
        FROM live_orders AS m JOIN lines AS l ON l_orderkey = key AND l.place <= m.place
        GROUP BY ALL
        HAVING arg_max(weight, l.place) > 0
    )
    GROUP BY ALL
),
states AS (
    SELECT place, key, coalesce(n_lines, 0) AS n_live, coalesce(total, 0) AS revenue,
        last_value(newest IGNORE NULLS) OVER so_far AS shown,
        lag(coalesce(n_lines, 0), 1, 0) OVER so_far AS old_n_live,
        lag(coalesce(n_orders, 0), 1, 0) OVER so_far AS old_n_orders, n_orders, just_inserted
    FROM moments LEFT JOIN live_orders USING (place, key) LEFT JOIN held_lines USING (place, key)
    WINDOW so_far AS (PARTITION BY key ORDER BY place)
)
SELECT place.source AS source, place.id AS line_id, key AS l_orderkey, shown.day AS o_orderdate,
    shown.priority AS o_shippriority, revenue, n_live,
    coalesce(
        just_inserted AND n_orders = old_n_orders OR n_orders > greatest(old_n_orders, 1), false
    ) AS duplicate
FROM states
WHERE n_live != old_n_live OR duplicate
