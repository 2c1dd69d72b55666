-- Every message with its fields and first failed check. DuckDB's JSON reader differs on repeated
-- fields and on text after the object, so the validation tests cover those cases directly.
WITH documents AS (
    SELECT *,
        CASE WHEN json_valid(msg_value) AND regexp_matches(msg_value, '^\s*\{')
            AND NOT regexp_matches(regexp_replace(msg_value, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[}\]]')
        THEN msg_value END AS doc
    FROM tx_messages
), fields AS (
    SELECT *,
        doc ->> 'tx_id' AS tx_id, doc ->> 'card_id' AS card_id, doc ->> 'merchant_id' AS merchant_id,
        doc ->> 'merchant_name' AS merchant_name, doc ->> 'category' AS category,
        doc ->> 'currency' AS currency, doc ->> 'city' AS city, doc ->> 'status' AS status,
        doc ->> 'timestamp' AS "timestamp",
        try_cast((doc -> 'amount')::VARCHAR AS DOUBLE) AS amount,
        try_cast((doc -> 'lat')::VARCHAR AS DOUBLE) AS lat,
        try_cast((doc -> 'lon')::VARCHAR AS DOUBLE) AS lon,
        list_filter(
            ['tx_id', 'card_id', 'merchant_id', 'merchant_name', 'category', 'amount', 'currency',
             'city', 'lat', 'lon', 'status', 'timestamp'],
            lambda field: json_extract_string(doc, field) IS NULL
        )[1] AS missing
    FROM documents
), timed AS (
    SELECT *,
        CASE WHEN regexp_full_match(upper("timestamp"), '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))')
        THEN try_cast(replace(regexp_replace(upper("timestamp"), '(\.\d{3})\d+', '\1'), 'T23:59:60', 'T23:59:59') AS TIMESTAMPTZ)
        END AS event_ts
    FROM fields
)
SELECT *,
    CASE
        WHEN doc IS NULL THEN 'JSON illisible'
        WHEN missing IS NOT NULL THEN 'champ requis manquant: ' || missing
        WHEN msg_key IS NULL THEN 'cle Kafka absente (attendu card_id)'
        WHEN msg_key <> card_id THEN 'cle Kafka != card_id'
        WHEN amount IS NULL THEN 'amount: type invalide'
        WHEN amount <= 0 THEN 'amount <= 0'
        WHEN currency NOT IN ('EUR', 'USD', 'GBP') THEN 'currency inconnue: ' || currency
        WHEN status NOT IN ('APPROVED', 'DECLINED') THEN 'status inconnu: ' || status
        WHEN lat IS NULL OR lon IS NULL THEN 'lat/lon: type invalide'
        WHEN lat NOT BETWEEN -90 AND 90 THEN 'lat hors bornes'
        WHEN lon NOT BETWEEN -180 AND 180 THEN 'lon hors bornes'
        WHEN event_ts IS NULL THEN 'timestamp non ISO-8601'
    END AS reason
FROM timed
