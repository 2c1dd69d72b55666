SELECT time_bucket(INTERVAL 1 HOUR, record_ts) AS hour_start, reason, count(*) AS rejected,
    count(DISTINCT msg_key) AS distinct_keys,
    count(*) / sum(count(*)) OVER (PARTITION BY hour_start) AS "share"
FROM ${checked_messages}
GROUP BY hour_start, reason
QUALIFY reason IS NOT NULL
