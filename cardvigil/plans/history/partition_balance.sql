SELECT log_partition, sum(n)::BIGINT AS payments, count(*) AS cards, count(*) FILTER (homes > 1) AS split_cards,
    first(card_id ORDER BY n DESC, card_id) AS busiest_card, max(n) / sum(n) AS busiest_share
FROM (
    SELECT log_partition, card_id, count(*) AS n, count(*) OVER (PARTITION BY card_id) AS homes
    FROM payments
    GROUP BY log_partition, card_id
)
GROUP BY log_partition
