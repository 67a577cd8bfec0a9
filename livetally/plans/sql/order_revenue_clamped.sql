-- uses: log_records, survivors
SELECT l_orderkey, o_orderdate, o_shippriority, sum(worth) AS revenue, count(*) AS n_live
FROM (SELECT DISTINCT o_orderkey, o_orderdate, o_shippriority FROM live_orders)
JOIN live_lines ON l_orderkey = o_orderkey
GROUP BY ALL
