SELECT kind AS type, count(*) AS "count"
FROM ${fraud_monitor_restart}
WHERE output <> 'dlq' AND kind <> 'merchant_stats'
GROUP BY kind
