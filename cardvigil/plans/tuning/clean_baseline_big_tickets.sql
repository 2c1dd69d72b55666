-- Each step finds a card's next alert, given the number and sum of its alerts so far.
WITH RECURSIVE baselines AS MATERIALIZED ${amount_baselines},
found(card_id, place, alerts, alerted_sum) AS (
    SELECT DISTINCT card_id, -1::BIGINT, 0::BIGINT, 0::DOUBLE FROM baselines
    UNION ALL
    SELECT card_id, min(prior_count), alerts + 1, alerted_sum + arg_min(amount, prior_count)
    FROM found
    JOIN baselines USING (card_id)
    WHERE prior_count > place AND prior_count - alerts >= 5
        AND amount > 10 * ((prior_sum - alerted_sum) / (prior_count - alerts))
    GROUP BY card_id, alerts, alerted_sum
)
SELECT log_partition, log_offset, b.card_id, amount,
    count(*) FILTER (place IS NULL) OVER arrival AS baseline_count,
    avg(amount) FILTER (place IS NULL) OVER arrival AS baseline_mean,
    NOT amount > 10 * prior_mean AS masked
FROM baselines AS b
LEFT JOIN found ON found.card_id = b.card_id AND place = prior_count
WINDOW arrival AS (PARTITION BY b.card_id ORDER BY prior_count)
QUALIFY place IS NOT NULL
