-- uses: log_records
WITH live AS (
    SELECT source, row_text, row_key, parent_source, parent_key, sum(weight) AS copies
    FROM records
    GROUP BY ALL
    HAVING copies > 0
),
orphans AS (
    SELECT *, (parent_source, parent_key) IN (
        SELECT (source, row_key) FROM records WHERE weight > 0
    ) AS parent_came
    FROM live
    WHERE parent_key IS NOT NULL
        AND (parent_source, parent_key) NOT IN (SELECT (source, row_key) FROM live)
)
SELECT source, parent_key, if(parent_came, 'deleted', 'never_inserted') AS reason,
    count(*) AS n_rows, sum(copies)::BIGINT AS n_copies
FROM orphans
GROUP BY ALL
