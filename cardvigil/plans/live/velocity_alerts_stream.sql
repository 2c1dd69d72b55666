WITH kept AS (
    SELECT card_id, time_bucket(INTERVAL 1 MINUTE, record_ts) AS opens,
        max(record_ts) OVER (PARTITION BY log_partition ORDER BY log_offset) AS time_then,
        max(record_ts) OVER (PARTITION BY log_partition) AS time_at_end
    FROM ${deduplicate_stream}
)
SELECT 'velocity_attack' AS type, card_id, count(*) AS "count",
    strftime(opens AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ') AS window_start,
    strftime((opens + INTERVAL 1 MINUTE) AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ') AS window_end
FROM kept
WHERE opens + INTERVAL 3 MINUTE > time_then
GROUP BY card_id, opens
HAVING count(*) >= 5 AND opens + INTERVAL 3 MINUTE <= min(time_at_end)
