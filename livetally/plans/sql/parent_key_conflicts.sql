-- uses: log_records
SELECT source, row_key AS parent_key, count(*) AS n_versions, sum(copies)::BIGINT AS n_copies
FROM (SELECT source, row_key, row_text, sum(weight) AS copies FROM records GROUP BY ALL)
WHERE copies > 0 AND source != 'lineitem_log'
GROUP BY ALL
HAVING n_copies > 1
