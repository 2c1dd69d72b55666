WITH grid AS (
    SELECT window_minutes, unnest([0, 1, 2, 5, 10, 30, 60, 180]) AS grace_minutes
    FROM (SELECT unnest([1, 5]) AS window_minutes)
)
SELECT grid.*, count(card_id) AS dropped, count(DISTINCT card_id) AS cards,
    count(card_id) / (SELECT nullif(count(*), 0) FROM payments) AS dropped_share
FROM grid
LEFT JOIN ${payment_windows} AS w
    ON w.window_minutes = grid.window_minutes AND window_end + to_minutes(grace_minutes) <= stream_time
GROUP BY grid.window_minutes, grace_minutes
