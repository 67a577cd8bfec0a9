-- uses: feed_records
SELECT * EXCLUDE (place, turn, worth), worth AS line_revenue FROM line_records
