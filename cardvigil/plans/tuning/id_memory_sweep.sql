WITH RECURSIVE clocked AS MATERIALIZED (
    SELECT log_partition, tx_id, log_offset, record_ts,
        max(record_ts) OVER (
            PARTITION BY log_partition ORDER BY log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS clock
    FROM payments
), grid AS (
    SELECT unnest([1, 5, 10, 30, 60, 120, 1440]) AS memory_minutes,
        (SELECT count(*) - count(DISTINCT (log_partition, tx_id)) FROM payments) AS repeats
), kept(memory_minutes, log_partition, tx_id, log_offset, kept_ts, again) AS (
    SELECT memory_minutes, log_partition, tx_id, min(log_offset), arg_min(record_ts, log_offset), false
    FROM clocked, grid
    GROUP BY ALL
    UNION ALL
    SELECT memory_minutes, log_partition, tx_id, min(c.log_offset), arg_min(record_ts, c.log_offset), true
    FROM kept
    JOIN clocked AS c USING (log_partition, tx_id)
    WHERE c.log_offset > kept.log_offset AND clock > kept_ts + to_minutes(memory_minutes)
    GROUP BY ALL
)
SELECT memory_minutes, repeats, count(*) FILTER (again) AS beyond_memory,
    beyond_memory / nullif(repeats, 0) AS beyond_share
FROM grid
LEFT JOIN kept USING (memory_minutes)
GROUP BY memory_minutes, repeats
