WITH payments AS ${valid_transactions}
SELECT * FROM ${per_message_outputs}
UNION ALL
SELECT 'alerts.velocity', card_id, type, strftime(window_start AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ'), "count"
FROM ${velocity_alerts}
UNION ALL
SELECT 'merchant.stats', merchant_id, type, strftime(window_start AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ'), volume
FROM ${merchant_health}
