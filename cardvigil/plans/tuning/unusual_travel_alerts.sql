SELECT log_partition, log_offset, card_id, to_city, distance_km, home_city,
    CASE WHEN home_city IS NOT NULL THEN 2 * 6371 * asin(least(1, sqrt(
        sin(radians(lat - home_lat) / 2) ** 2
        + cos(radians(home_lat)) * cos(radians(lat)) * sin(radians(lon - home_lon) / 2) ** 2
    ))) END AS km_from_home
FROM ${impossible_travel_alerts}
JOIN payments USING (log_partition, log_offset, card_id)
LEFT JOIN ${usual_locations} USING (card_id)
WHERE home_city IS NULL OR km_from_home > 500
