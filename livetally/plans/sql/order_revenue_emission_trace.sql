-- uses: feed_records, triples
WITH changes AS (
    SELECT l_orderkey, o_orderdate, o_shippriority, l_extendedprice, l_discount, l_shipdate, worth,
        greatest(
            {delivery: c.delivery, turn: c.turn, place: c.place},
            {delivery: o.delivery, turn: o.turn, place: o.place},
            {delivery: l.delivery, turn: l.turn, place: l.place}
        ) AS last_read,
        sum(weight)::BIGINT AS net
    FROM triples
    GROUP BY ALL
),
steps AS (SELECT *, sign(net) AS step, unnest(range(abs(net))) AS copy_no FROM changes),
trace AS (
    SELECT l_orderkey, o_orderdate, o_shippriority, count(*) OVER so_far AS emission_no,
        last_read.place.source AS source, last_read.place.id AS line_id,
        last_read.delivery AS delivery, if(step < 0, 'DELETE', 'INSERT') AS op,
        l_extendedprice, l_discount, l_shipdate, worth AS line_revenue,
        sum(step * worth) OVER so_far AS revenue, sum(step) OVER so_far::BIGINT AS n_live
    FROM steps
    WINDOW so_far AS (
        PARTITION BY l_orderkey, o_orderdate, o_shippriority
        ORDER BY last_read, l_extendedprice, l_discount, l_shipdate, copy_no
    )
)
SELECT *, format(
    'RealTimeResult(isValid=true, l_orderkey={}, o_orderdate={}, o_shippriority={}, revenue={})',
    l_orderkey, o_orderdate, o_shippriority, revenue::VARCHAR
) AS result_line
FROM trace
