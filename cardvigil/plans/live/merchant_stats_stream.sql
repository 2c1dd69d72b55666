WITH payments AS ${valid_transactions}
SELECT * REPLACE (
    strftime(window_start AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ') AS window_start,
    strftime(window_end AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ') AS window_end
)
FROM ${merchant_health} AS health
WHERE health.window_end + INTERVAL 2 MINUTE <= ALL (SELECT max(record_ts) FROM payments GROUP BY log_partition)
