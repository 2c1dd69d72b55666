SELECT card_id, lat AS prev_lat, lon AS prev_lon, city AS prev_city, event_ts AS prev_ts,
    sum(amount) OVER (PARTITION BY card_id) AS amount_sum, count(*) OVER (PARTITION BY card_id) AS amount_count
FROM payments
QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY event_ts DESC, log_offset DESC, log_partition DESC) = 1
