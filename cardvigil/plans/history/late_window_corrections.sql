WITH complete AS (
    SELECT merchant_id, time_bucket(INTERVAL 5 MINUTE, record_ts) AS window_start, count(*) AS n,
        sum(amount) AS total, count(*) FILTER (status = 'DECLINED') AS refused
    FROM payments
    GROUP BY ALL
)
SELECT merchant_id, window_start, coalesce(volume, 0) AS old_volume, suspect AS old_suspect, n AS new_volume,
    floor(total * 100 + 0.500001) / 100 AS new_total_amount,
    floor(refused / n * 1000 + 0.500001) / 1000 AS new_declined_rate, 5 * refused > 2 * n AS new_suspect
FROM complete
LEFT JOIN ${merchant_health} USING (merchant_id, window_start)
WHERE n > coalesce(volume, 0)
