WITH affected AS (
    SELECT merchant_id, episode_start, card_id, min(record_ts) AS declined_ts
    FROM ${outage_episodes}
    JOIN payments USING (merchant_id)
    WHERE status = 'DECLINED' AND record_ts >= episode_start AND record_ts < episode_end
    GROUP BY ALL
), followed AS (
    SELECT a.merchant_id, episode_start, count(p.tx_id) AS anywhere, count(*) FILTER (p.merchant_id = a.merchant_id) AS here
    FROM affected AS a
    LEFT JOIN payments AS p
        ON p.card_id = a.card_id AND status = 'APPROVED'
        AND record_ts > declined_ts AND record_ts <= declined_ts + INTERVAL 30 MINUTE
    GROUP BY a.merchant_id, episode_start, a.card_id
)
SELECT merchant_id, episode_start, count(*) AS affected_cards, count(*) FILTER (here > 0) AS paid_here,
    count(*) FILTER (here = 0 AND anywhere > 0) AS paid_elsewhere, count(*) FILTER (anywhere = 0) AS gave_up
FROM followed
GROUP BY ALL
