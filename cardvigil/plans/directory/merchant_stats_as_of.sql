SELECT w.merchant_id, window_start, volume, suspect, version, v.name, v.category, v.city
FROM ${merchant_health} AS w
LEFT JOIN ${merchant_history} AS v
    ON v.merchant_id = w.merchant_id
    AND valid_from <= window_end + INTERVAL 2 MINUTE
    AND coalesce(valid_to, 'infinity') > window_end + INTERVAL 2 MINUTE
