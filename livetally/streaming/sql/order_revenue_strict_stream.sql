-- uses: log_records, survivors, held_rows
SELECT * FROM held_revenue
