WITH payments AS ${valid_transactions}
SELECT merchant_id, (event_ts AT TIME ZONE 'UTC')::DATE AS event_day, currency,
    count(*) FILTER (status = 'APPROVED') AS approved, count(*) FILTER (status = 'DECLINED') AS declined,
    coalesce(sum(amount) FILTER (status = 'APPROVED'), 0) AS approved_amount
FROM ${first_deliveries}
GROUP BY ALL
