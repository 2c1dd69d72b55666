WITH RECURSIVE reported AS ${reported_payments},
places AS (
    SELECT lat, lon, row_number() OVER (ORDER BY lat, lon) AS place FROM reported GROUP BY lat, lon
), links AS (
    SELECT a.place, b.place AS other
    FROM places AS a
    JOIN places AS b ON b.lat BETWEEN a.lat - 0.01 AND a.lat + 0.01
    WHERE 2 * 6371 * asin(least(1, sqrt(
        sin(radians(b.lat - a.lat) / 2) ** 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2
    ))) <= 1
), reached(place, other) AS (
    SELECT * FROM links
    UNION
    SELECT reached.place, links.other FROM reached JOIN links ON links.place = reached.other
)
SELECT arg_min(lat, place) AS anchor_lat, arg_min(lon, place) AS anchor_lon, count(DISTINCT place) AS places,
    count(DISTINCT (card_id, tx_id)) AS transactions, count(DISTINCT card_id) AS cards,
    count(DISTINCT merchant_id) AS merchants
FROM reported
JOIN places USING (lat, lon)
JOIN (SELECT place, min(other) AS anchor FROM reached GROUP BY place) USING (place)
GROUP BY anchor
