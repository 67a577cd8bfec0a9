-- Every customer record with each of its order records and each of their line item records.
all_triples AS (
    SELECT c_custkey, c_mktsegment, c_nationkey, l_orderkey, o_orderdate, o_shippriority,
        l_extendedprice, l_discount, l_shipdate, worth, c, o, l,
        c.weight * o.weight * l.weight AS weight,
        greatest(c.place, o.place, l.place) AS cause
    FROM customer_records AS c
    JOIN order_records AS o ON o_custkey = c_custkey
    JOIN line_records AS l ON l_orderkey = o_orderkey
),
triples AS (
    SELECT * FROM all_triples
    WHERE c_mktsegment = 'BUILDING' AND o_orderdate < '1995-03-15' AND l_shipdate > '1995-03-15'
),
order_revenue AS (
    SELECT l_orderkey, o_orderdate, o_shippriority,
        sum(weight * worth) AS revenue, sum(weight)::BIGINT AS n_live
    FROM triples
    GROUP BY ALL
    HAVING sum(weight) > 0
),
-- A group's totals after each record that changes them.
order_revenue_steps AS (
    SELECT *, sum(revenue_step) OVER so_far AS revenue, sum(live_step) OVER so_far AS n_live
    FROM (
        SELECT l_orderkey, o_orderdate, o_shippriority, cause,
            sum(weight * worth) AS revenue_step, sum(weight) AS live_step
        FROM triples
        GROUP BY ALL
    )
    WHERE revenue_step != 0 OR live_step != 0
    WINDOW so_far AS (PARTITION BY l_orderkey, o_orderdate, o_shippriority ORDER BY cause)
)
