WITH visits AS (
    SELECT merchant_id, coalesce(visit_ts < fraud_ts, false) AS victim
    FROM (SELECT merchant_id, card_id, min(event_ts) AS visit_ts FROM payments GROUP BY ALL)
    LEFT JOIN (SELECT card_id, min(event_ts) AS fraud_ts FROM ${reported_payments} GROUP BY ALL) USING (card_id)
)
SELECT merchant_id, count(*) AS cards, count(*) FILTER (victim) AS victims,
    victims / (cards * (SELECT avg(victim::INTEGER) FROM visits)) AS lift
FROM visits
GROUP BY merchant_id
HAVING victims >= 3
