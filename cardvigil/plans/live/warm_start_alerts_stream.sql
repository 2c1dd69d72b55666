-- The history is moved to offsets below any that the feed can have.
WITH feed AS ${valid_transactions},
everything AS (
    SELECT * REPLACE (log_offset::HUGEINT - (1::HUGEINT << 64) AS log_offset) FROM payments
    UNION ALL BY NAME
    SELECT * FROM feed
), alerts AS (
    WITH payments AS (SELECT * FROM everything)
    SELECT type, log_partition, log_offset, distance_km AS measure FROM ${impossible_travel_alerts}
    UNION ALL
    SELECT type, log_partition, log_offset, ratio FROM ${big_ticket_alerts}
)
SELECT type, feed.log_partition, feed.log_offset, card_id, tx_id, measure
FROM feed
JOIN alerts USING (log_partition, log_offset)
