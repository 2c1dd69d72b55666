-- After an id's first row, the next one kept is the first that arrives once the last kept one has expired.
WITH RECURSIVE clocked AS MATERIALIZED (
    SELECT *,
        max(record_ts) OVER (
            PARTITION BY log_partition ORDER BY log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS clock
    FROM ${valid_transactions}
), kept(log_partition, tx_id, log_offset, kept_ts) AS (
    SELECT log_partition, tx_id, min(log_offset), arg_min(record_ts, log_offset) FROM clocked GROUP BY ALL
    UNION ALL
    SELECT log_partition, tx_id, min(c.log_offset), arg_min(record_ts, c.log_offset)
    FROM kept
    JOIN clocked AS c USING (log_partition, tx_id)
    WHERE c.log_offset > kept.log_offset AND clock > kept_ts + INTERVAL 10 MINUTE
    GROUP BY ALL
)
SELECT log_partition, log_offset, card_id, tx_id, amount, status, record_ts
FROM clocked
SEMI JOIN kept USING (log_partition, log_offset)
