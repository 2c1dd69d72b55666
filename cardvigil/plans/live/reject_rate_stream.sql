SELECT window_start, window_start + INTERVAL 15 MINUTE AS window_end, count(*) AS messages, count(reason) AS rejected,
    count(*) FILTER (reason = 'JSON illisible') AS unreadable, rejected / messages AS reject_rate,
    messages >= 20 AND 100 * rejected > 15 * messages AS alarm
FROM (
    SELECT reason, time_bucket(INTERVAL 5 MINUTE, record_ts) - to_minutes(unnest([0, 5, 10])) AS window_start
    FROM ${checked_messages}
)
GROUP BY window_start
