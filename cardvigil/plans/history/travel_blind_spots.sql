-- An accepted payment and the ignored ones that follow it share a number.
WITH judged AS (
    SELECT *, event_ts = max(event_ts) OVER (PARTITION BY card_id ORDER BY log_offset, log_partition) AS accepted
    FROM payments
), numbered AS (
    SELECT *, count(*) FILTER (accepted) OVER (PARTITION BY card_id ORDER BY log_offset, log_partition) AS spell
    FROM judged
)
SELECT seen.log_partition, seen.log_offset, card_id, seen.city, seen.event_ts, count(*) AS ignored,
    count(*) FILTER (2 * 6371 * asin(least(1, sqrt(
        sin(radians(missed.lat - seen.lat) / 2) ** 2
        + cos(radians(seen.lat)) * cos(radians(missed.lat)) * sin(radians(missed.lon - seen.lon) / 2) ** 2
    ))) > 500) AS far_away,
    max(epoch_us(seen.event_ts) - epoch_us(missed.event_ts)) / 60e6 AS minutes_stale,
    (epoch_us(seen.event_ts) - epoch_us(seen.record_ts)) / 60e6 AS minutes_ahead
FROM numbered AS seen
JOIN numbered AS missed USING (card_id, spell)
WHERE seen.accepted AND NOT missed.accepted
GROUP BY ALL
