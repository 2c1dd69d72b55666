SELECT *
FROM ${merchant_window_stats}
WHERE window_start + INTERVAL 7 MINUTE <= ALL (SELECT max(record_ts) FROM payments GROUP BY log_partition)
