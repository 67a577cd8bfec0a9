-- uses: log_records
SELECT change_id, arrived_at::DATE AS arrival_day, array_to_string([
    regexp_replace(coalesce(field, ''), '[|\r\n]', ' ', 'g') || '|'
    FOR field IN [
        l_orderkey::VARCHAR, l_partkey::VARCHAR, l_suppkey::VARCHAR, l_linenumber::VARCHAR,
        l_quantity::VARCHAR, l_extendedprice::VARCHAR, l_discount::VARCHAR, l_tax::VARCHAR,
        l_returnflag, l_linestatus, l_shipdate::VARCHAR, l_commitdate::VARCHAR,
        l_receiptdate::VARCHAR, l_shipinstruct, l_shipmode, l_comment, place.op
    ]
], '') AS raw_line
FROM line_records
