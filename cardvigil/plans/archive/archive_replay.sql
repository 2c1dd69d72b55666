SELECT row_number() OVER (ORDER BY due, topic || '.jsonl', line_no) AS replay_no, topic, line_no,
    coalesce(msg_key, '') AS msg_key, msg_value, epoch_ms(ts_ms) AT TIME ZONE 'UTC' AS record_ts
FROM (
    SELECT *, max(ts_ms) OVER (PARTITION BY topic ORDER BY line_no) AS due
    FROM ${read_topic_archive}
    WHERE NOT malformed
)
