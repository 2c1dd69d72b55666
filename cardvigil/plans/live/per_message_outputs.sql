-- The three outputs that need no window to close.
SELECT 'dlq' AS output, msg_key, reason AS kind, raw AS detail, NULL::DOUBLE AS measure FROM ${dead_letters}
UNION ALL
SELECT 'alerts.geo', card_id, type, to_ts, distance_km FROM ${impossible_travel_stream}
UNION ALL
SELECT 'alerts.amount', card_id, type, tx_id, average FROM ${big_ticket_stream}
