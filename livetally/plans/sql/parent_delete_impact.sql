-- uses: log_records, triples
WITH deletes AS (
    SELECT place FROM customer_records WHERE weight < 0 AND c_mktsegment = 'BUILDING'
    UNION ALL
    SELECT place FROM order_records WHERE weight < 0 AND o_orderdate < '1995-03-15'
),
effects AS (
    SELECT cause, l_orderkey, sum(weight) AS net, sum(weight * worth) AS revenue
    FROM triples
    GROUP BY ALL
)
SELECT place.source AS source, place.id AS change_id, count(*) FILTER (net != 0) AS n_orders,
    coalesce(-sum(net), 0)::BIGINT AS n_lines, coalesce(-sum(revenue), 0) AS revenue_withdrawn
FROM deletes LEFT JOIN effects ON cause = place
GROUP BY ALL
