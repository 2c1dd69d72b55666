SELECT merchant_id AS msg_key,
    json_object('merchant_id', merchant_id, 'name', name, 'category', category, 'city', city)::VARCHAR AS msg_value
FROM ${latest_merchants}
