-- uses: feed_records, survivors, held_rows
SELECT * FROM held_revenue
