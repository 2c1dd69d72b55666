SELECT CASE WHEN 5 * declined > 2 * volume THEN 'merchant_outage' ELSE 'merchant_stats' END AS type,
    merchant_id, name, category, city, volume, floor(amount_sum * 100 + 0.500001) / 100 AS total_amount,
    floor(declined / volume * 1000 + 0.500001) / 1000 AS declined_rate, 5 * declined > 2 * volume AS suspect,
    window_start, window_start + INTERVAL 5 MINUTE AS window_end
FROM ${merchant_window_stats}
LEFT JOIN ${latest_merchants} USING (merchant_id)
