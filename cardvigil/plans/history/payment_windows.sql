-- Each payment in its one-minute and its five-minute window, with the stream time at its arrival.
SELECT *, time_bucket(to_minutes(window_minutes), record_ts) + to_minutes(window_minutes) AS window_end
FROM (
    SELECT *, unnest([1, 5]) AS window_minutes
    FROM (SELECT *, max(record_ts) OVER (PARTITION BY log_partition ORDER BY log_offset) AS stream_time FROM payments)
)
