WITH documents AS (
    SELECT *, CASE WHEN json_valid(msg_value) AND regexp_matches(msg_value, '^\s*\{') THEN msg_value END AS parsed
    FROM merchant_messages
), flat AS (
    SELECT *,
        CASE WHEN NOT list_has_any(json_type(parsed, ['$.merchant_id', '$.name', '$.category', '$.city']), ['ARRAY', 'OBJECT'])
        THEN parsed END AS doc
    FROM documents
)
SELECT log_partition, log_offset, msg_key,
    CASE WHEN msg_value IS NULL THEN 'deleted' WHEN doc IS NULL THEN 'malformed' ELSE 'ok' END AS state,
    doc ->> 'merchant_id' AS merchant_id, doc ->> 'name' AS name, doc ->> 'category' AS category, doc ->> 'city' AS city
FROM flat
