WITH windowed AS (
    SELECT log_partition, log_offset,
        count(DISTINCT tx_id) OVER (
            PARTITION BY card_id, time_bucket(INTERVAL 1 MINUTE, record_ts) ORDER BY log_offset, log_partition
        ) AS minute_count,
        avg((status = 'DECLINED')::INTEGER) OVER (
            PARTITION BY merchant_id, time_bucket(INTERVAL 5 MINUTE, record_ts) ORDER BY log_offset, log_partition
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS merchant_declined_rate
    FROM payments
)
SELECT log_partition, log_offset, baselines.card_id, minute_count, distance_km, "minutes", prior_count,
    amount / prior_mean AS amount_ratio, merchant_declined_rate
FROM windowed
JOIN ${amount_baselines} AS baselines USING (log_partition, log_offset)
LEFT JOIN ${travel_legs} USING (log_partition, log_offset)
