SELECT log_partition, log_offset, msg_key, reason, msg_value AS raw
FROM ${checked_messages}
WHERE reason IS NOT NULL
