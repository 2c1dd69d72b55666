WITH payments AS ${valid_transactions}
SELECT type, alerts.card_id, from_city, to_city, distance_km, "minutes",
    replace(strftime(from_ts AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ'), '.000Z', 'Z') AS from_ts,
    "timestamp" AS to_ts, log_partition, log_offset
FROM ${impossible_travel_alerts} AS alerts
JOIN payments USING (log_partition, log_offset)
