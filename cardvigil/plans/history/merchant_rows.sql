SELECT *, time_bucket(INTERVAL 5 MINUTE, record_ts) AS window_start
FROM payments
QUALIFY window_start + INTERVAL 7 MINUTE > max(record_ts) OVER (PARTITION BY log_partition ORDER BY log_offset)
