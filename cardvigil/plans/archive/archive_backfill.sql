WITH replayed AS (
    SELECT topic, msg_key, msg_value, record_ts, 0 AS log_partition, line_no AS log_offset FROM ${archive_replay}
), tx_messages AS (
    SELECT * FROM replayed WHERE topic = 'pay.transactions'
), merchant_messages AS (
    SELECT * FROM replayed WHERE topic = 'pay.merchants'
), payments AS ${valid_transactions}
SELECT alert_id, type, subject_id, alert_ts, measure, name AS merchant_name
FROM ${all_alerts}
LEFT JOIN ${latest_merchants} ON type = 'merchant_outage' AND merchant_id = subject_id
