WITH significant AS (
    SELECT *, epoch(window_start) / 300 - row_number() OVER (PARTITION BY merchant_id ORDER BY window_start) AS episode
    FROM ${merchant_window_stats}
    WHERE volume >= 10 AND 5 * declined > 2 * volume
)
SELECT merchant_id, min(window_start) AS episode_start, max(window_start) + INTERVAL 5 MINUTE AS episode_end, name,
    count(*) AS windows, sum(volume)::BIGINT AS volume, sum(declined)::BIGINT AS declined,
    sum(declined) / sum(volume) AS declined_rate
FROM significant
LEFT JOIN ${latest_merchants} USING (merchant_id)
GROUP BY merchant_id, name, episode
