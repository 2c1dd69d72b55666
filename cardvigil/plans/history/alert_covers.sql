-- One row per alert and payment that it covers.
SELECT concat_ws('|', type, card_id, epoch(window_start)::BIGINT) AS alert_id, type, card_id AS subject_id,
    window_end AS alert_ts, "count"::DOUBLE AS measure, card_id, tx_id
FROM ${velocity_alerts} JOIN ${velocity_rows} USING (card_id, window_start)
UNION ALL
SELECT concat_ws('|', type, p.card_id, log_partition, log_offset), type, p.card_id, record_ts, distance_km, p.card_id, p.tx_id
FROM ${impossible_travel_alerts} JOIN payments AS p USING (log_partition, log_offset)
UNION ALL
SELECT concat_ws('|', type, p.card_id, log_partition, log_offset), type, p.card_id, record_ts, ratio, p.card_id, p.tx_id
FROM ${big_ticket_alerts} JOIN payments AS p USING (log_partition, log_offset)
UNION ALL
SELECT concat_ws('|', type, merchant_id, epoch(window_start)::BIGINT), type, merchant_id, window_end, declined_rate, card_id, tx_id
FROM ${merchant_outages} JOIN ${merchant_rows} USING (merchant_id, window_start)
