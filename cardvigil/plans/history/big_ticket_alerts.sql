SELECT 'big_ticket' AS type, p.card_id, p.amount, floor(prior_mean * 100 + 0.500001) / 100 AS average,
    floor(p.amount / prior_mean * 10 + 0.500001) / 10 AS ratio, tx_id, event_ts, log_partition, log_offset
FROM ${amount_baselines}
JOIN payments AS p USING (log_partition, log_offset)
WHERE prior_count >= 5 AND p.amount > 10 * prior_mean
