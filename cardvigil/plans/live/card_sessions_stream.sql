WITH marked AS (
    SELECT *, coalesce(record_ts > lag(record_ts) OVER (PARTITION BY card_id ORDER BY record_ts) + INTERVAL 2 MINUTE, true) AS opens
    FROM ${valid_transactions}
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY card_id ORDER BY record_ts) AS session_no FROM marked
)
SELECT card_id, min(record_ts) AS session_start, max(record_ts) AS session_end,
    count(DISTINCT tx_id) AS transactions, count(DISTINCT merchant_id) AS merchants
FROM numbered
GROUP BY card_id, session_no
HAVING transactions >= 5
