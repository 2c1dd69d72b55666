WITH firsts AS ${first_deliveries},
homes AS (
    SELECT card_id, city AS home_city, lat AS home_lat, lon AS home_lon
    FROM (
        SELECT *, count(*) OVER (PARTITION BY card_id, city) AS in_city,
            count(*) OVER (PARTITION BY card_id, city, lat, lon) AS at_spot
        FROM firsts
    )
    QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY in_city DESC, city, at_spot DESC, lat, lon) = 1
)
SELECT card_id, count(*) AS transactions, home_city, home_lat, home_lon,
    avg((2 * 6371 * asin(least(1, sqrt(
        sin(radians(lat - home_lat) / 2) ** 2
        + cos(radians(home_lat)) * cos(radians(lat)) * sin(radians(lon - home_lon) / 2) ** 2
    ))) <= 500)::INTEGER) AS near_share
FROM firsts
JOIN homes USING (card_id)
GROUP BY ALL
HAVING count(*) >= 5
