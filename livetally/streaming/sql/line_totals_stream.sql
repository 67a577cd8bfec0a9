-- uses: log_records
SELECT l_orderkey, sum(weight * worth) AS revenue, sum(weight)::BIGINT AS n_live,
    sum(weight) > 0 AS live
FROM line_records
GROUP BY ALL
