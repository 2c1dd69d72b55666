SELECT from_city, to_city, count(*) AS legs, count(DISTINCT card_id) AS cards,
    count(*) FILTER (exact_km > 500 AND exact_minutes < 10) AS alerts, alerts / legs AS alert_share,
    median(exact_minutes) AS median_minutes
FROM ${unrounded_legs}
WHERE from_city <> to_city
GROUP BY from_city, to_city
