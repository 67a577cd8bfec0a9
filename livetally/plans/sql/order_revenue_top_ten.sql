-- uses: plain_lines
SELECT row_number() OVER (ORDER BY revenue DESC, o_orderdate, l_orderkey)::INT AS place, *
FROM (
    SELECT l_orderkey, o_orderdate, o_shippriority, sum(round(exact_worth, 2)) AS revenue
    FROM plain_lines
    GROUP BY ALL
)
QUALIFY place <= 10
