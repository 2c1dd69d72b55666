-- Each step drops the edges that have an end with no other edge. The core is the step that drops none.
WITH RECURSIVE edges AS (
    SELECT DISTINCT card_id, merchant_id FROM ${reported_payments}
), peeled(card_id, merchant_id, stays, settled) AS (
    SELECT *, true, false FROM edges
    UNION ALL
    SELECT *, bool_and(stays) OVER ()
    FROM (
        SELECT card_id, merchant_id,
            least(count(*) OVER (PARTITION BY card_id), count(*) OVER (PARTITION BY merchant_id)) >= 2 AS stays
        FROM peeled
        WHERE peeled.stays AND NOT settled
    )
), ends AS (
    SELECT unnest(['card', 'merchant']) AS kind, unnest([card_id, merchant_id]) AS node_id, settled
    FROM edges
    LEFT JOIN (SELECT * FROM peeled WHERE settled) USING (card_id, merchant_id)
)
SELECT kind, node_id, count(*) AS degree, count(settled) AS core_degree
FROM ends
GROUP BY ALL
HAVING core_degree > 0
