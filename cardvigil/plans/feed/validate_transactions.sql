SELECT log_partition, log_offset, msg_key, reason FROM ${checked_messages}
