-- Every alert with client country, merchant category and country, and card type.
SELECT a.alert_id, a.transaction_id, a.transaction_date, a.amount, a.alert_level, a.status,
       c.country AS client_country, m.category AS merchant_category, m.country AS merchant_country, t.card_type
FROM fraud_alerts a
LEFT JOIN bank_clients c ON a.client_id = c.id
LEFT JOIN merchants m ON a.merchant_id = m.id
LEFT JOIN cards k ON a.card_id = k.id
LEFT JOIN card_types t ON k.card_type_id = t.id
