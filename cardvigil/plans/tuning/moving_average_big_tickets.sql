SELECT log_partition, log_offset, card_id, amount, count(*) OVER recent AS recent_count, avg(amount) OVER recent AS recent_mean
FROM payments
WINDOW recent AS (PARTITION BY card_id ORDER BY epoch_us(record_ts) RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING)
QUALIFY recent_count >= 5 AND amount > 10 * recent_mean
