SELECT alert_id, type, subject_id, alert_ts, measure, count(*) AS covered FROM ${alert_covers} GROUP BY ALL
