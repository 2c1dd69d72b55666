WITH marked AS (
    SELECT *, row_number() OVER timeline AS place,
        coalesce(lag(status) OVER timeline = 'DECLINED' AND event_ts <= lag(event_ts) OVER timeline + INTERVAL 5 MINUTE, false) AS continues
    FROM ${first_deliveries}
    WINDOW timeline AS (PARTITION BY card_id ORDER BY event_ts, log_offset, log_partition)
), numbered AS (
    SELECT *, status = 'DECLINED' AS refused, count(*) FILTER (NOT continues) OVER (PARTITION BY card_id ORDER BY place) AS run_no
    FROM marked
)
SELECT card_id, arg_min(tx_id, place) AS first_tx_id, min(event_ts) AS run_start, max(event_ts) FILTER (refused) AS run_end,
    count(*) FILTER (refused) AS declines, count(DISTINCT merchant_id) FILTER (refused) AS merchants,
    max(tx_id) FILTER (NOT refused) AS approved_tx_id, max(amount) FILTER (NOT refused) AS approved_amount
FROM numbered
GROUP BY card_id, run_no
HAVING declines >= 3
