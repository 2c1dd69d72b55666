WITH RECURSIVE reported AS ${reported_payments},
links AS (
    SELECT DISTINCT a.card_id, b.card_id AS other
    FROM reported AS a
    JOIN reported AS b USING (merchant_id)
    WHERE a.card_id <> b.card_id AND abs(epoch_us(a.event_ts) - epoch_us(b.event_ts)) <= 600e6
), reached(card_id, other) AS (
    SELECT * FROM links
    UNION
    SELECT reached.card_id, links.other FROM reached JOIN links ON links.card_id = reached.other
)
SELECT card_id, ring_id, count(*) OVER (PARTITION BY ring_id) AS ring_size,
    (sum(transactions) OVER (PARTITION BY ring_id))::BIGINT AS ring_transactions
FROM (SELECT card_id, min(other) AS ring_id FROM reached GROUP BY card_id)
JOIN (SELECT card_id, count(DISTINCT tx_id) AS transactions FROM reported GROUP BY card_id) USING (card_id)
