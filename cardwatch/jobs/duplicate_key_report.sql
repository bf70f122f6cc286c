-- Values of declared-unique columns occurring two or more times.
SELECT 'bank_clients' AS table_name, 'id' AS key_column, CAST(id AS VARCHAR) AS key_value, count(*) AS occurrences
  FROM bank_clients WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'merchants', 'id', CAST(id AS VARCHAR), count(*) FROM merchants WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'card_types', 'id', CAST(id AS VARCHAR), count(*) FROM card_types WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'card_types', 'card_type', card_type, count(*) FROM card_types WHERE card_type IS NOT NULL GROUP BY card_type HAVING count(*) > 1
UNION ALL SELECT 'cards', 'id', CAST(id AS VARCHAR), count(*) FROM cards WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'cards', 'card_number', card_number, count(*) FROM cards WHERE card_number IS NOT NULL GROUP BY card_number HAVING count(*) > 1
UNION ALL SELECT 'payment_details', 'id', CAST(id AS VARCHAR), count(*) FROM payment_details WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'fraud_alerts', 'alert_id', CAST(alert_id AS VARCHAR), count(*) FROM fraud_alerts WHERE alert_id IS NOT NULL GROUP BY alert_id HAVING count(*) > 1
