-- uses: log_records
WITH balances AS (
    SELECT *, sum(weight) OVER history AS balance, count(*) OVER history AS step
    FROM order_records
    WINDOW history AS (
        PARTITION BY o_orderkey, o_custkey, o_orderdate, o_shippriority ORDER BY place
    )
)
SELECT opens.o_orderkey, opens.o_custkey, opens.o_orderdate, opens.o_shippriority,
    opens.change_id AS opened_by, opens.arrived_at AS valid_from,
    arg_min(closes.change_id, closes.step) AS closed_by, min(closes.arrived_at) AS valid_to
FROM balances AS opens
LEFT JOIN (SELECT * FROM balances WHERE balance = 0) AS closes
    ON closes.o_orderkey = opens.o_orderkey AND closes.o_custkey = opens.o_custkey
    AND closes.o_orderdate = opens.o_orderdate AND closes.o_shippriority = opens.o_shippriority
    AND closes.step > opens.step
WHERE opens.weight > 0 AND opens.balance = 1
GROUP BY ALL
