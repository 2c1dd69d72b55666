SELECT *, subject_id AS card_id FROM ${all_alerts} WHERE type <> 'merchant_outage'
