SELECT type, count(*) AS "count" FROM ${all_alerts} GROUP BY type
