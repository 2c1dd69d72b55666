SELECT card_id, window_start, count(*) AS "count" FROM ${velocity_rows} GROUP BY ALL
