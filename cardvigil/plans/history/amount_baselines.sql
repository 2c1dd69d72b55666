SELECT log_partition, log_offset, card_id, amount, count(*) OVER earlier AS prior_count,
    coalesce(sum(amount) OVER earlier, 0) AS prior_sum, avg(amount) OVER earlier AS prior_mean
FROM payments
WINDOW earlier AS (
    PARTITION BY card_id ORDER BY log_offset, log_partition ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
