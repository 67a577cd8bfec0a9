-- uses: plain_lines
SELECT *, revenue - revenue_rounded_once AS drift
FROM (
    SELECT l_orderkey, count(*) AS n_lines, sum(round(exact_worth, 2)) AS revenue,
        round(sum(exact_worth), 2) AS revenue_rounded_once
    FROM plain_lines
    GROUP BY ALL
)
WHERE revenue != revenue_rounded_once
