SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY log_offset, log_partition) AS line_no, msg_key,
    coalesce(msg_value, '') AS msg_value, floor(epoch_us(record_ts) / 1000)::BIGINT AS ts_ms, false AS malformed
FROM (
    SELECT 'pay.transactions' AS topic, * FROM tx_messages
    UNION ALL BY NAME
    SELECT 'pay.merchants' AS topic, * FROM merchant_messages
)
