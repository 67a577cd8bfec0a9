-- uses: log_records
SELECT change_id, arrived_at::DATE AS arrival_day, array_to_string([
    regexp_replace(coalesce(field, ''), '[|\r\n]', ' ', 'g') || '|'
    FOR field IN [
        o_orderkey::VARCHAR, o_custkey::VARCHAR, o_orderstatus, o_totalprice::VARCHAR,
        o_orderdate::VARCHAR, o_orderpriority, o_clerk, o_shippriority::VARCHAR, o_comment, place.op
    ]
], '') AS raw_line
FROM order_records
