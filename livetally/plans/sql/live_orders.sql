-- uses: log_records, survivors
SELECT * FROM live_orders
