SELECT report_id, log_partition, log_offset, card_id, tx_id, merchant_id, amount,
    (epoch_us(reported_ts) - epoch_us(record_ts)) / 60e6 AS delay_minutes
FROM (SELECT DISTINCT * FROM fraud_reports)
JOIN payments USING (card_id, tx_id)
WHERE reported_ts BETWEEN record_ts AND record_ts + INTERVAL 72 HOUR
