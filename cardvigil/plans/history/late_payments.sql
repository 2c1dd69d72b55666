SELECT log_partition, log_offset, window_minutes, card_id, merchant_id, record_ts, window_end, stream_time
FROM ${payment_windows}
WHERE window_end + INTERVAL 2 MINUTE <= stream_time
