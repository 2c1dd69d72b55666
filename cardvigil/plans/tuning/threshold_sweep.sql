WITH grid AS (
    SELECT 'velocity_attack' AS type, unnest([3, 4, 5, 6, 8]) AS threshold
    UNION ALL SELECT 'impossible_travel', unnest([250, 500, 1000, 2000, 5000])
    UNION ALL SELECT 'big_ticket', unnest([3, 5, 10, 20, 50])
    UNION ALL SELECT 'merchant_outage', unnest([20, 30, 40, 50, 65])
), fired AS (
    SELECT grid.*, card_id AS subject FROM grid JOIN ${velocity_counts} ON type = 'velocity_attack' AND "count" >= threshold
    UNION ALL
    SELECT grid.*, card_id FROM grid JOIN ${unrounded_legs}
        ON type = 'impossible_travel' AND exact_km > threshold AND exact_minutes < 10
    UNION ALL
    SELECT grid.*, card_id FROM grid JOIN ${amount_baselines}
        ON type = 'big_ticket' AND prior_count >= 5 AND amount > threshold * prior_mean
    UNION ALL
    SELECT grid.*, merchant_id FROM grid JOIN ${merchant_window_stats}
        ON type = 'merchant_outage' AND 100 * declined > threshold * volume
)
SELECT type, threshold, count(subject) AS alerts, count(DISTINCT subject) AS subjects
FROM grid
LEFT JOIN fired USING (type, threshold)
GROUP BY ALL
