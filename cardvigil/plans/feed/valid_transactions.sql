SELECT tx_id, card_id, merchant_id, merchant_name, category, amount, currency, city, lat, lon, status,
    "timestamp", event_ts, record_ts, log_partition, log_offset
FROM ${checked_messages}
WHERE reason IS NULL
