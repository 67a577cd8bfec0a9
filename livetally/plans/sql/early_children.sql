-- uses: log_records
WITH parents AS (
    SELECT source AS parent_source, row_key AS parent_key, min(arrived_at) AS parent_arrived_at
    FROM records
    WHERE weight > 0
    GROUP BY source, row_key
)
SELECT source, parent_key, parent_arrived_at, count(*) AS n_early,
    max(epoch_us(parent_arrived_at) - epoch_us(arrived_at)) // 1000000 AS max_wait_seconds
FROM records JOIN parents USING (parent_source, parent_key)
WHERE arrived_at < parent_arrived_at
GROUP BY ALL
