SELECT * FROM ${per_message_outputs}
UNION ALL
SELECT 'alerts.velocity', card_id, type, window_start, "count" FROM ${velocity_alerts_stream}
UNION ALL
SELECT 'merchant.stats', merchant_id, type, window_start, volume FROM ${merchant_stats_stream}
