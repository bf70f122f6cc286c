-- Row count and highest id per bank table.
WITH recs AS (SELECT DISTINCT topic_partition, topic_offset, id, __deleted FROM payment_stream),
cur AS (SELECT * FROM recs QUALIFY row_number() OVER (PARTITION BY id ORDER BY topic_offset DESC) = 1),
pay AS (SELECT id FROM cur WHERE NOT (__deleted IS NULL OR __deleted = 'true'))
SELECT 'bank_clients' AS table_name, count(*) AS row_count, coalesce(max(id), 0) AS max_id FROM bank_clients
UNION ALL SELECT 'merchants', count(*), coalesce(max(id), 0) FROM merchants
UNION ALL SELECT 'card_types', count(*), coalesce(max(id), 0) FROM card_types
UNION ALL SELECT 'cards', count(*), coalesce(max(id), 0) FROM cards
UNION ALL SELECT 'payment_details', count(*), coalesce(max(id), 0) FROM payment_details
UNION ALL SELECT 'fraud_alerts', count(*), coalesce(max(alert_id), 0) FROM fraud_alerts
UNION ALL SELECT 'payments', count(*), coalesce(max(id), 0) FROM pay
UNION ALL SELECT 'payment_records', count(*), coalesce(max(id), 0) FROM recs
