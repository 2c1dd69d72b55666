WITH disputed AS (
    SELECT DISTINCT card_id, tx_id, true AS hit FROM payments JOIN fraud_reports USING (card_id, tx_id)
), covers AS (
    SELECT unnest([c.type, 'any']) AS type, alert_id, card_id, tx_id, hit
    FROM ${alert_covers} AS c
    LEFT JOIN disputed USING (card_id, tx_id)
), counts AS (
    SELECT type, count(DISTINCT alert_id) AS alerts, count(DISTINCT alert_id) FILTER (hit) AS confirmed,
        count(DISTINCT (card_id, tx_id)) FILTER (hit) AS caught, (SELECT count(*) FROM disputed) AS reported
    FROM (SELECT unnest(['velocity_attack', 'impossible_travel', 'big_ticket', 'merchant_outage', 'any']) AS type)
    LEFT JOIN covers USING (type)
    GROUP BY type
)
SELECT *, confirmed / nullif(alerts, 0) AS alert_precision, caught / nullif(reported, 0) AS fraud_recall FROM counts
