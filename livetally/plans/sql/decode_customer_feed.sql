-- uses: feed_records
SELECT * EXCLUDE (place, turn) FROM customer_records
