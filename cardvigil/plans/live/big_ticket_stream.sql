WITH payments AS ${valid_transactions}
SELECT type, alerts.card_id, alerts.amount, average, ratio, alerts.tx_id, "timestamp", log_partition, log_offset
FROM ${big_ticket_alerts} AS alerts
JOIN payments USING (log_partition, log_offset)
