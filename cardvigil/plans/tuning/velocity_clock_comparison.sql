WITH firsts AS ${first_deliveries},
by_record AS (SELECT card_id, time_bucket(INTERVAL 1 MINUTE, record_ts) AS window_start, count(*) AS r FROM firsts GROUP BY ALL),
by_event AS (SELECT card_id, time_bucket(INTERVAL 1 MINUTE, event_ts) AS window_start, count(*) AS e FROM firsts GROUP BY ALL)
SELECT card_id, window_start, coalesce(r, 0) AS record_count, coalesce(e, 0) AS event_count,
    CASE WHEN r >= 5 AND e >= 5 THEN 'both' WHEN r >= 5 THEN 'record_only' ELSE 'event_only' END AS verdict
FROM by_record
FULL JOIN by_event USING (card_id, window_start)
WHERE r >= 5 OR e >= 5
