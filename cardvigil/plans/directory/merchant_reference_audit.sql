SELECT merchant_id,
    CASE
        WHEN count(d.log_offset) > 0 THEN 'listed'
        WHEN merchant_id IN (SELECT msg_key FROM merchant_messages WHERE msg_value IS NULL) THEN 'deleted'
        ELSE 'unknown'
    END AS listing,
    count(tx_id) AS payment_count,
    CASE WHEN count(d.name) > 0 THEN count(*) FILTER (p.merchant_name <> d.name) END AS name_mismatches,
    CASE WHEN count(d.category) > 0 THEN count(*) FILTER (p.category <> d.category) END AS category_mismatches,
    CASE WHEN count(d.city) > 0 THEN count(*) FILTER (p.city <> d.city) END AS city_mismatches
FROM payments AS p
FULL JOIN ${latest_merchants} AS d USING (merchant_id)
GROUP BY merchant_id
