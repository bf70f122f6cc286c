-- Rows whose non-NULL foreign key matches no referenced row.
WITH recs AS (SELECT DISTINCT * FROM payment_stream),
cur AS (SELECT * FROM recs QUALIFY row_number() OVER (PARTITION BY id ORDER BY topic_offset DESC) = 1),
pay AS (SELECT * FROM cur WHERE NOT (__deleted IS NULL OR __deleted = 'true'))
SELECT 'cards' AS child_table, 'client_id' AS fk_column, c.id AS child_id, c.client_id AS missing_value
  FROM cards c WHERE c.client_id IS NOT NULL AND c.client_id NOT IN (SELECT id FROM bank_clients WHERE id IS NOT NULL)
UNION ALL SELECT 'cards', 'card_type_id', c.id, c.card_type_id
  FROM cards c WHERE c.card_type_id IS NOT NULL AND c.card_type_id NOT IN (SELECT id FROM card_types WHERE id IS NOT NULL)
UNION ALL SELECT 'payments', 'client_id', p.id, p.client_id
  FROM pay p WHERE p.client_id IS NOT NULL AND p.client_id NOT IN (SELECT id FROM bank_clients WHERE id IS NOT NULL)
UNION ALL SELECT 'payments', 'merchant_id', p.id, p.merchant_id
  FROM pay p WHERE p.merchant_id IS NOT NULL AND p.merchant_id NOT IN (SELECT id FROM merchants WHERE id IS NOT NULL)
UNION ALL SELECT 'payments', 'card_id', p.id, p.card_id
  FROM pay p WHERE p.card_id IS NOT NULL AND p.card_id NOT IN (SELECT id FROM cards WHERE id IS NOT NULL)
UNION ALL SELECT 'payment_details', 'transaction_id', d.id, d.transaction_id
  FROM payment_details d WHERE d.transaction_id IS NOT NULL AND d.transaction_id NOT IN (SELECT id FROM pay)
