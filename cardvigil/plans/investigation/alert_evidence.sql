SELECT alert_id, a.card_id,
    count(*) FILTER (record_ts <= alert_ts) AS before_count,
    count(*) FILTER (record_ts <= alert_ts AND status = 'DECLINED') AS before_declined,
    count(*) FILTER (record_ts > alert_ts AND status = 'APPROVED') AS after_approved,
    coalesce(sum(amount) FILTER (record_ts > alert_ts AND status = 'APPROVED'), 0) AS after_amount
FROM ${card_alerts} AS a
LEFT JOIN ${first_deliveries} AS p
    ON p.card_id = a.card_id AND record_ts > alert_ts - INTERVAL 60 MINUTE AND record_ts <= alert_ts + INTERVAL 60 MINUTE
GROUP BY ALL
