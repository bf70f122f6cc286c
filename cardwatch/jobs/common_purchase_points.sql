-- Per merchant, its cards and those that paid there before their first confirmed fraud.
WITH recs AS (SELECT DISTINCT * FROM payment_stream),
conf AS (
  SELECT *, CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}')
                 THEN try_cast(replace(transaction_date, 'T', ' ') AS TIMESTAMP) END AS ts
  FROM recs),
cur AS (SELECT * FROM conf QUALIFY row_number() OVER (PARTITION BY id ORDER BY topic_offset DESC) = 1),
pay AS (SELECT id, merchant_id, card_id, ts FROM cur WHERE NOT (__deleted IS NULL OR __deleted = 'true')),
fraud AS (SELECT card_id, min(transaction_date) AS at FROM fraud_alerts WHERE status = 'confirmed' GROUP BY card_id),
n AS (SELECT merchant_id, count(DISTINCT p.card_id) AS cards, count(DISTINCT CASE WHEN p.ts < f.at THEN p.card_id END) AS compromised_cards
      FROM pay p LEFT JOIN fraud f USING (card_id) WHERE merchant_id IS NOT NULL AND p.card_id IS NOT NULL GROUP BY merchant_id)
SELECT *, CAST(((20000 * compromised_cards + cards) // (2 * cards)) / 10000.0 AS DECIMAL(5,4)) AS compromised_ratio FROM n
