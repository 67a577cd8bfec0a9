-- uses: log_records, triples
SELECT * FROM order_revenue
