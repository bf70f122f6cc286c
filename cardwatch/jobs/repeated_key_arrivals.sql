-- Ids that a table has more than once, with the number of rows too many.
SELECT 'bank_clients' AS table_name, id AS id, count(*) - 1 AS repeats FROM bank_clients WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1 UNION ALL
SELECT 'merchants' AS table_name, id AS id, count(*) - 1 AS repeats FROM merchants WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1 UNION ALL
SELECT 'card_types' AS table_name, id AS id, count(*) - 1 AS repeats FROM card_types WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1 UNION ALL
SELECT 'cards' AS table_name, id AS id, count(*) - 1 AS repeats FROM cards WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1 UNION ALL
SELECT 'payment_details' AS table_name, id AS id, count(*) - 1 AS repeats FROM payment_details WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1 UNION ALL
SELECT 'fraud_alerts' AS table_name, alert_id AS id, count(*) - 1 AS repeats FROM fraud_alerts WHERE alert_id IS NOT NULL GROUP BY alert_id HAVING count(*) > 1
