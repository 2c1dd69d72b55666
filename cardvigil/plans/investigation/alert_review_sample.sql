SELECT alert_id, type, (alert_ts AT TIME ZONE 'UTC')::DATE AS alert_day, sha256(alert_id) AS ticket,
    greatest(1, count(*) OVER (PARTITION BY type, alert_day) / 25) AS weight
FROM ${all_alerts}
QUALIFY row_number() OVER (PARTITION BY type, alert_day ORDER BY ticket) <= 25
