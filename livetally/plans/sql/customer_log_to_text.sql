-- uses: log_records
SELECT change_id, arrived_at::DATE AS arrival_day, array_to_string([
    regexp_replace(coalesce(field, ''), '[|\r\n]', ' ', 'g') || '|'
    FOR field IN [
        c_custkey::VARCHAR, c_name, c_address, c_nationkey::VARCHAR, c_phone, c_acctbal::VARCHAR,
        c_mktsegment, c_comment, place.op
    ]
], '') AS raw_line
FROM customer_records
