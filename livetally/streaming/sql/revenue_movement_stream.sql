-- uses: log_records, triples
SELECT date_trunc('hour', cause.arrived_at) AS hour_start, cause.source AS source, cause.op AS op,
    sum(weight)::BIGINT AS n_live_change, sum(weight * worth) AS revenue_change
FROM triples
GROUP BY ALL
HAVING n_live_change != 0 OR revenue_change != 0
