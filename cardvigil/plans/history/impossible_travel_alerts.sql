SELECT 'impossible_travel' AS type, card_id, from_city, to_city,
    floor(exact_km * 10 + 0.500001) / 10 AS distance_km, floor(exact_minutes * 10 + 0.500001) / 10 AS "minutes",
    from_ts, to_ts, log_partition, log_offset
FROM ${unrounded_legs}
WHERE exact_km > 500 AND exact_minutes < 10
