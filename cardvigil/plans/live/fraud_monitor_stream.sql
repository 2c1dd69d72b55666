SELECT output, msg_key, kind, count(*) AS messages FROM ${fraud_monitor_restart} GROUP BY ALL
