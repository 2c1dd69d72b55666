WITH deliveries AS (
    SELECT *, 0 AS source FROM payments
    UNION ALL BY NAME
    SELECT *, 1 AS source FROM ${valid_transactions}
)
SELECT card_id, tx_id, merchant_id, amount, currency, status, event_ts,
    last_value(status) OVER whole AS last_status, count(*) OVER whole AS deliveries,
    CASE WHEN source = 1 THEN 'feed' WHEN max(source) OVER whole = 0 THEN 'history' ELSE 'both' END AS origin
FROM deliveries
WINDOW whole AS (
    PARTITION BY card_id, tx_id ORDER BY source, log_offset, log_partition
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
QUALIFY row_number() OVER whole = 1
