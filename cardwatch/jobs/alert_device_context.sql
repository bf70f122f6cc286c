-- Alerts with every detail row of their payment.
SELECT a.alert_id, d.id AS detail_id, a.transaction_id, a.alert_level, d.device_info, d.ip_address, d.location,
       d.created_at AS detail_created_at
FROM fraud_alerts a JOIN payment_details d ON a.transaction_id = d.transaction_id
