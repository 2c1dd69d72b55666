SELECT tx_id, count(*) AS deliveries,
    count(DISTINCT (card_id, merchant_id, amount, currency, status, event_ts)) AS versions,
    count(DISTINCT card_id) AS cards,
    concat_ws(',',
        CASE WHEN count(DISTINCT card_id) > 1 THEN 'card_id' END,
        CASE WHEN count(DISTINCT merchant_id) > 1 THEN 'merchant_id' END,
        CASE WHEN count(DISTINCT amount) > 1 THEN 'amount' END,
        CASE WHEN count(DISTINCT currency) > 1 THEN 'currency' END,
        CASE WHEN count(DISTINCT status) > 1 THEN 'status' END,
        CASE WHEN count(DISTINCT event_ts) > 1 THEN 'event_ts' END
    ) AS differing,
    min(record_ts) AS first_seen, max(record_ts) AS last_seen
FROM payments
GROUP BY tx_id
HAVING versions > 1
