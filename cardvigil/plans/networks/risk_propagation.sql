WITH RECURSIVE pairs AS (
    SELECT DISTINCT card_id, merchant_id FROM payments
), edges AS (
    SELECT 'card' AS kind, card_id AS node_id, 'merchant' AS other_kind, merchant_id AS other_id FROM pairs
    UNION ALL
    SELECT 'merchant', merchant_id, 'card', card_id FROM pairs
), nodes AS (
    SELECT kind, node_id, degree, CASE WHEN source THEN 1 / count(*) FILTER (source) OVER () ELSE 0 END AS base
    FROM (
        SELECT kind, node_id, count(*) AS degree, kind = 'card' AND node_id IN (SELECT card_id FROM fraud_reports) AS source
        FROM edges
        GROUP BY kind, node_id
    )
), walk(step, kind, node_id, degree, score) AS (
    SELECT 0, kind, node_id, degree, base FROM nodes
    UNION ALL
    SELECT step + 1, n.kind, n.node_id, n.degree, 0.15 * n.base + 0.85 * sum(walk.score / walk.degree)
    FROM walk
    JOIN edges AS e ON e.other_kind = walk.kind AND e.other_id = walk.node_id
    JOIN nodes AS n ON n.kind = e.kind AND n.node_id = e.node_id
    WHERE step < 10
    GROUP BY step, n.kind, n.node_id, n.degree, n.base
)
SELECT kind, node_id, degree, score FROM walk WHERE step = 10
