WITH accepted AS (
    SELECT * FROM payments
    QUALIFY event_ts = max(event_ts) OVER (PARTITION BY card_id ORDER BY log_offset, log_partition)
), paired AS (
    SELECT *, city AS to_city, event_ts AS to_ts,
        lag(city) OVER arrival AS from_city, lag(event_ts) OVER arrival AS from_ts,
        lag(lat) OVER arrival AS from_lat, lag(lon) OVER arrival AS from_lon
    FROM accepted
    WINDOW arrival AS (PARTITION BY card_id ORDER BY log_offset, log_partition)
)
SELECT *, (epoch_us(to_ts) - epoch_us(from_ts)) / 60e6 AS exact_minutes,
    2 * 6371 * asin(least(1, sqrt(
        sin(radians(lat - from_lat) / 2) ** 2
        + cos(radians(from_lat)) * cos(radians(lat)) * sin(radians(lon - from_lon) / 2) ** 2
    ))) AS exact_km
FROM paired
WHERE from_ts IS NOT NULL
