-- uses: log_records
SELECT change_id, l_orderkey, weight * worth AS delta,
    sum(weight * worth) OVER so_far AS revenue, sum(weight) OVER so_far::BIGINT AS n_live
FROM line_records
WINDOW so_far AS (PARTITION BY l_orderkey ORDER BY arrived_at, change_id)
