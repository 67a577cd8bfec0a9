-- uses: feed_records
SELECT source, delivery,
    count(*) FILTER (fault IS NULL AND weight > 0) AS n_inserts,
    count(*) FILTER (fault IS NULL AND weight < 0) AS n_deletes,
    count(fault) AS n_rejected,
    count(DISTINCT integers[1]) FILTER (fault IS NULL) AS n_keys
FROM checked_lines
GROUP BY ALL
