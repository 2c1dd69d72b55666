WITH kept AS (
    SELECT log_partition, log_offset, time_bucket(INTERVAL 1 MINUTE, record_ts) + INTERVAL 3 MINUTE AS closes,
        max(record_ts) OVER (PARTITION BY log_partition ORDER BY log_offset) AS time_then,
        max(record_ts) OVER (PARTITION BY log_partition) AS time_at_end
    FROM ${deduplicate_stream}
)
SELECT log_partition, count(*) AS messages, count(reason) AS dead_letters,
    count(*) FILTER (reason IS NULL AND closes IS NULL) AS repeats,
    count(*) FILTER (closes <= time_then) AS late,
    count(*) FILTER (closes > time_then AND closes <= time_at_end) AS counted,
    count(*) FILTER (closes > time_at_end) AS pending,
    max(time_at_end) AS stream_time
FROM ${checked_messages}
LEFT JOIN kept USING (log_partition, log_offset)
GROUP BY log_partition
