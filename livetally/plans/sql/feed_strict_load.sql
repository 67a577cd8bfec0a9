-- uses: feed_records
SELECT source, delivery, count(*) AS n_lines, count(fault) AS n_malformed,
    min(line_id) FILTER (fault IS NOT NULL) AS first_bad_line_id,
    if(count(fault) = 0, 'loaded', 'refused') AS status,
    if(count(fault) = 0, count(*), 0) AS n_loaded
FROM checked_lines
GROUP BY ALL
