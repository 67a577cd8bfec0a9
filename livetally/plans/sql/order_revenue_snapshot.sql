-- uses: plain_lines
SELECT l_orderkey, o_orderdate, o_shippriority,
    sum(round(exact_worth, 2)) AS revenue, count(*) AS n_live
FROM plain_lines
GROUP BY ALL
