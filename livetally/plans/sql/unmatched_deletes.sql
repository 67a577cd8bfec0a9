-- uses: log_records
WITH balances AS (
    SELECT *, sum(weight) OVER history::BIGINT AS balance, count(*) OVER history AS step
    FROM records
    WINDOW history AS (PARTITION BY source, row_text ORDER BY arrived_at, change_id)
)
SELECT source, change_id, arrived_at, row_key, balance, (
    SELECT min(later.arrived_at) FROM balances AS later
    WHERE later.source = unmatched.source AND later.row_text = unmatched.row_text
        AND later.step > unmatched.step AND later.balance > unmatched.balance
) AS settled_at
FROM balances AS unmatched
WHERE weight < 0 AND balance < 0
