WITH days AS (
    SELECT (alert_ts AT TIME ZONE 'UTC')::DATE AS alert_day, card_id, count(DISTINCT type)::INTEGER AS rules, count(*) AS alerts
    FROM ${card_alerts}
    GROUP BY ALL
), approved AS (
    SELECT (record_ts AT TIME ZONE 'UTC')::DATE AS alert_day, card_id, sum(amount) AS total
    FROM ${first_deliveries}
    WHERE status = 'APPROVED'
    GROUP BY ALL
)
SELECT alert_day, (row_number() OVER (PARTITION BY alert_day ORDER BY rules DESC, alerts DESC, card_id))::INTEGER AS place,
    card_id, rules, alerts, coalesce(total, 0) AS approved_amount
FROM days
LEFT JOIN approved USING (alert_day, card_id)
QUALIFY place <= 50
