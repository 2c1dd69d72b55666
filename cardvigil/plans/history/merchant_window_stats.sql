SELECT merchant_id, window_start, count(*) AS volume, sum(amount) AS amount_sum,
    count(*) FILTER (status = 'DECLINED') AS declined
FROM ${merchant_rows}
GROUP BY ALL
