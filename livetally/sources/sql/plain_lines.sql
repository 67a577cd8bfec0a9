-- The plain tables' unshipped lines, each with its exact worth.
plain_lines AS (
    SELECT l_orderkey, o_orderdate::DATE AS o_orderdate, 0 AS o_shippriority,
        try_cast(l_extendedprice::VARCHAR AS DECIMAL(20, 2))
            * (1 - try_cast(l_discount::VARCHAR AS DECIMAL(15, 2))) AS exact_worth
    FROM customer
    JOIN orders ON o_custkey = c_custkey
    JOIN lineitem ON l_orderkey = o_orderkey
    WHERE c_mktsegment = 'BUILDING'
        AND o_orderdate::DATE < '1995-03-15' AND l_shipdate::DATE > '1995-03-15'
        AND abs(l_extendedprice) < 1e12 AND abs(l_discount) < 1e12
)
