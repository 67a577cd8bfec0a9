-- The fields of every feed line, and each field read as an integer, a decimal and a date.
feed_lines AS (
    SELECT *,
        [if(regexp_full_match(f, '[+-]?[0-9]+'), try_cast(f AS BIGINT), NULL)
            FOR f IN fields] AS integers,
        [if(regexp_full_match(f, '[+-]?[0-9]{1,13}([.][0-9]{1,2})?'),
            try_cast(f AS DECIMAL(15, 2)), NULL) FOR f IN fields] AS decimals,
        [if(regexp_full_match(f, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND f >= '0001',
            try_cast(f AS DATE), NULL) FOR f IN fields] AS dates,
        [nullif(f, '') FOR f IN fields] AS texts,
        CASE WHEN source != 'customer_feed' THEN if(fields[-1] = 'DELETE', 'DELETE', 'INSERT')
             WHEN len(fields) = 9 THEN fields[9]
             ELSE 'INSERT' END AS op,
        {delivery: delivery, rank: rank, id: line_id, source: source} AS place,
        line_id - min(line_id) OVER (PARTITION BY source, delivery) AS turn
    FROM (
        SELECT *, string_split(rtrim(raw_line, '|'), '|') AS fields
        FROM (
            SELECT 'customer_feed' AS source, 0 AS rank, * FROM customer_feed
            UNION ALL SELECT 'order_feed', 1, * FROM order_feed
            UNION ALL SELECT 'lineitem_feed', 2, * FROM lineitem_feed
        )
    )
),
-- The first fault of each line, which is null if it is well-formed.
checked_lines AS (
    SELECT *, if(op = 'DELETE', -1, 1) AS weight,
        CASE source
            WHEN 'customer_feed' THEN CASE
                WHEN integers[1] IS NULL THEN {name: 'c_custkey', text: texts[1]}
                WHEN texts[7] IS NULL THEN {name: 'c_mktsegment', text: texts[7]}
                WHEN op NOT IN ('INSERT', 'DELETE') THEN {name: 'op', text: op} END
            WHEN 'order_feed' THEN CASE
                WHEN integers[1] IS NULL THEN {name: 'o_orderkey', text: texts[1]}
                WHEN integers[2] IS NULL THEN {name: 'o_custkey', text: texts[2]}
                WHEN dates[5] IS NULL THEN {name: 'o_orderdate', text: texts[5]}
                WHEN try_cast(integers[8] AS INT) IS NULL
                    THEN {name: 'o_shippriority', text: texts[8]} END
            ELSE CASE
                WHEN integers[1] IS NULL THEN {name: 'l_orderkey', text: texts[1]}
                WHEN decimals[6] IS NULL THEN {name: 'l_extendedprice', text: texts[6]}
                WHEN decimals[7] IS NULL THEN {name: 'l_discount', text: texts[7]}
                WHEN dates[11] IS NULL THEN {name: 'l_shipdate', text: texts[11]} END
        END AS fault
    FROM feed_lines
),
customer_records AS (
    SELECT line_id, delivery, integers[1] AS c_custkey, texts[2] AS c_name, texts[3] AS c_address,
        try_cast(integers[4] AS INT) AS c_nationkey, texts[5] AS c_phone, decimals[6] AS c_acctbal,
        texts[7] AS c_mktsegment, texts[8] AS c_comment, op, weight, place, turn
    FROM checked_lines
    WHERE source = 'customer_feed' AND fault IS NULL
),
order_records AS (
    SELECT line_id, delivery, integers[1] AS o_orderkey, integers[2] AS o_custkey,
        texts[3] AS o_orderstatus, decimals[4] AS o_totalprice, dates[5] AS o_orderdate,
        texts[6] AS o_orderpriority, texts[7] AS o_clerk,
        try_cast(integers[8] AS INT) AS o_shippriority, texts[9] AS o_comment,
        op, weight, place, turn
    FROM checked_lines
    WHERE source = 'order_feed' AND fault IS NULL
),
line_records AS (
    SELECT line_id, delivery, integers[1] AS l_orderkey, integers[2] AS l_partkey,
        integers[3] AS l_suppkey, try_cast(integers[4] AS INT) AS l_linenumber,
        decimals[5] AS l_quantity, decimals[6] AS l_extendedprice, decimals[7] AS l_discount,
        decimals[8] AS l_tax, texts[9] AS l_returnflag, texts[10] AS l_linestatus,
        dates[11] AS l_shipdate, dates[12] AS l_commitdate, dates[13] AS l_receiptdate,
        texts[14] AS l_shipinstruct, texts[15] AS l_shipmode, texts[16] AS l_comment, op, weight,
        round(decimals[6]::DECIMAL(20, 2) * (1 - decimals[7]), 2)::DECIMAL(38, 2) AS worth,
        place, turn
    FROM checked_lines
    WHERE source = 'lineitem_feed' AND fault IS NULL
)
