SELECT (3 - grouping(stat_day) - grouping(category) - grouping(city))::INTEGER AS depth, stat_day, category, city,
    count(DISTINCT merchant_id) AS merchants, sum(volume)::BIGINT AS volume, sum(declined)::BIGINT AS declined,
    sum(total_amount) AS total_amount, count(*) FILTER (suspect) AS outage_windows
FROM (SELECT *, (window_start AT TIME ZONE 'UTC')::DATE AS stat_day FROM ${merchant_health})
JOIN ${merchant_window_stats} USING (merchant_id, window_start, volume)
GROUP BY ROLLUP (stat_day, category, city)
HAVING count(*) > 0
