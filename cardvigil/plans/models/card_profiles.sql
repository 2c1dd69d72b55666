SELECT card_id, ln(count(*)) AS log_count, avg(ln(amount)) AS mean_log_amount,
    avg((status = 'DECLINED')::INTEGER) AS declined_share, 1 - max(in_city) / count(*) AS away_share
FROM (SELECT *, count(*) OVER (PARTITION BY card_id, city) AS in_city FROM payments)
GROUP BY card_id
HAVING count(*) >= 5
