SELECT log_partition, log_offset, card_id, from_city, to_city, from_ts, to_ts,
    floor(exact_km * 10 + 0.500001) / 10 AS distance_km, exact_minutes AS "minutes"
FROM ${unrounded_legs}
