WITH changes AS (
    SELECT decoded.*, max(record_ts) OVER arrival AS valid_from
    FROM ${decode_merchant_records} AS decoded
    JOIN (SELECT log_partition, log_offset, record_ts FROM merchant_messages) USING (log_partition, log_offset)
    WHERE state <> 'malformed'
    WINDOW arrival AS (PARTITION BY msg_key ORDER BY log_offset, log_partition)
    QUALIFY [state, name, category, city] IS DISTINCT FROM lag([state, name, category, city]) OVER arrival
)
SELECT msg_key AS merchant_id, (count(*) FILTER (state = 'ok') OVER arrival)::INTEGER AS version,
    name, category, city, valid_from, lead(valid_from) OVER arrival AS valid_to
FROM changes
WINDOW arrival AS (PARTITION BY msg_key ORDER BY log_offset, log_partition)
QUALIFY state = 'ok'
