WITH marked AS (
    SELECT *, coalesce(alert_ts > lag(alert_ts) OVER (PARTITION BY card_id ORDER BY alert_ts) + INTERVAL 30 MINUTE, true) AS opens
    FROM ${card_alerts}
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY card_id ORDER BY alert_ts) AS case_no FROM marked
)
SELECT card_id, min(alert_ts) AS case_start, max(alert_ts) AS case_end,
    count(*) FILTER (type = 'velocity_attack') AS velocity_count,
    count(*) FILTER (type = 'impossible_travel') AS travel_count,
    count(*) FILTER (type = 'big_ticket') AS big_ticket_count
FROM numbered
GROUP BY card_id, case_no
