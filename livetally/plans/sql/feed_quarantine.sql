-- uses: feed_records
SELECT source, line_id, delivery, raw_line, fault.name AS bad_column,
    CASE WHEN fault.name = 'op' THEN 'unknown_op'
         WHEN fault.text IS NULL THEN 'missing'
         ELSE 'unparsable' END AS reason
FROM checked_lines
WHERE fault IS NOT NULL
