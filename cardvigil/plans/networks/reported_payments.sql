SELECT * FROM payments SEMI JOIN fraud_reports USING (card_id, tx_id)
