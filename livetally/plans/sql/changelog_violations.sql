-- uses: log_records
SELECT source, row_text, row_key, count(*) FILTER (weight > 0) AS n_inserts,
    count(*) FILTER (weight < 0) AS n_deletes, sum(weight)::BIGINT AS net
FROM records
GROUP BY ALL
HAVING net NOT IN (0, 1)
