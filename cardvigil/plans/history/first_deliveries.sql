SELECT *, count(*) OVER (PARTITION BY card_id, tx_id) AS deliveries
FROM payments
QUALIFY row_number() OVER (PARTITION BY card_id, tx_id ORDER BY log_offset, log_partition) = 1
