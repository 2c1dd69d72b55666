WITH counted AS (
    SELECT card_id, tx_id, record_ts,
        count(*) OVER (
            PARTITION BY card_id ORDER BY epoch_us(record_ts) RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW
        ) AS "count"
    FROM ${first_deliveries}
), noticed AS (
    SELECT DISTINCT card_id, unnest([window_start, window_end]) AS window_start FROM ${velocity_alerts}
)
SELECT counted.*, noticed.card_id IS NULL AS missed
FROM counted
LEFT JOIN noticed ON noticed.card_id = counted.card_id AND window_start = time_bucket(INTERVAL 1 MINUTE, record_ts)
WHERE "count" >= 5
