WITH letters AS (
    SELECT * FROM ${checked_messages} WHERE reason IS NOT NULL
), retried AS (
    WITH tx_messages AS (
        SELECT log_partition, log_offset, record_ts, coalesce(nullif(msg_key, ''), card_id, msg_key) AS msg_key,
            CASE WHEN doc IS NOT NULL THEN regexp_replace(
                regexp_replace(
                    json_merge_patch(doc, json_object('currency', upper(trim(currency, ' ')), 'status', upper(trim(status, ' ')))),
                    '"(amount|lat|lon)":"(-?\d+)[.,](\d+)"', '"\1":\2.\3', 'g'),
                '"(amount|lat|lon)":"(-?\d+)"', '"\1":\2', 'g')
            END AS msg_value
        FROM letters
    )
    SELECT * FROM ${checked_messages}
)
SELECT log_partition, log_offset, letters.reason AS old_reason, retried.reason AS new_reason,
    recovered.card_id, recovered.amount, recovered.currency, recovered.status
FROM letters
JOIN retried USING (log_partition, log_offset)
LEFT JOIN (SELECT * FROM retried WHERE reason IS NULL) AS recovered USING (log_partition, log_offset)
