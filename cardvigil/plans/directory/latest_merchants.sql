SELECT msg_key AS merchant_id, name, category, city, log_partition, log_offset
FROM ${decode_merchant_records}
WHERE state <> 'malformed'
QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY log_offset DESC, log_partition DESC) = 1 AND state = 'ok'
