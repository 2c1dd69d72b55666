SELECT card_id, tx_id, merchant_id, amount, currency, status, event_ts, record_ts, log_partition, log_offset, deliveries
FROM ${first_deliveries}
