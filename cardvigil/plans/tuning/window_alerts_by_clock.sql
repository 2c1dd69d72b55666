WITH ruled AS (
    SELECT 'velocity_attack' AS type, card_id AS subject_id, INTERVAL 1 MINUTE AS size, * FROM ${first_deliveries}
    UNION ALL BY NAME
    SELECT 'merchant_outage' AS type, merchant_id AS subject_id, INTERVAL 5 MINUTE AS size, * FROM payments
), counted AS (
    SELECT *, time_bucket(size, if(clock = 'event', event_ts, record_ts)) AS window_start,
        window_start + size + INTERVAL 2 MINUTE AS closes
    FROM (SELECT *, unnest(['record', 'event']) AS clock FROM ruled)
    QUALIFY closes > max(if(clock = 'event', least(event_ts, record_ts), record_ts)) OVER (
        PARTITION BY clock, type, log_partition ORDER BY log_offset
    )
), windows AS (
    SELECT clock, type, subject_id, window_start, closes, count(*) AS covered,
        count(*) FILTER (status = 'DECLINED') AS declined
    FROM counted
    GROUP BY ALL
)
SELECT clock, type, subject_id, window_start,
    if(type = 'velocity_attack', covered, floor(declined / covered * 1000 + 0.500001) / 1000) AS measure, covered,
    closes <= TIMESTAMPTZ '2025-03-30 06:00:00+00' AS is_final
FROM windows
WHERE if(type = 'velocity_attack', covered >= 5, 5 * declined > 2 * covered)
