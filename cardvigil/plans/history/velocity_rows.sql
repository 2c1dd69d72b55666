SELECT *, time_bucket(INTERVAL 1 MINUTE, record_ts) AS window_start
FROM ${first_deliveries}
QUALIFY window_start + INTERVAL 3 MINUTE > max(record_ts) OVER (PARTITION BY log_partition ORDER BY log_offset)
