-- uses: log_records
WITH days AS (
    SELECT source, arrived_at::DATE AS arrival_day,
        count(*) FILTER (weight > 0) AS n_inserts, count(*) FILTER (weight < 0) AS n_deletes
    FROM records
    GROUP BY ALL
),
identities AS (
    SELECT days.*, row_text, count(*) AS n, sum(weight) AS net
    FROM days JOIN records ON records.source = days.source AND arrived_at::DATE <= arrival_day
    GROUP BY ALL
)
SELECT source, arrival_day, n_inserts, n_deletes, sum(n)::BIGINT AS n_records,
    count(*) FILTER (net > 0) AS n_live_rows, count(*) FILTER (net < 0) AS n_negative_rows
FROM identities
GROUP BY ALL
