SELECT 'velocity_attack' AS type, card_id, "count", window_start, window_start + INTERVAL 1 MINUTE AS window_end
FROM ${velocity_counts}
WHERE "count" >= 5
