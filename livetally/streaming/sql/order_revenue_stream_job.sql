-- uses: feed_records, triples
SELECT * FROM order_revenue
