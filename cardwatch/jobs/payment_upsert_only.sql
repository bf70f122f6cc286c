-- Inserts and updates only: per id the highest-offset record with __deleted = 'false'.
WITH recs AS (SELECT DISTINCT * FROM payment_stream WHERE __deleted = 'false'),
conf AS (
  SELECT *, CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}')
                 THEN try_cast(replace(transaction_date, 'T', ' ') AS TIMESTAMP) END AS ts
  FROM recs)
SELECT id, client_id, merchant_id, card_id, amount, currency, ts AS transaction_date, status
FROM conf QUALIFY row_number() OVER (PARTITION BY id ORDER BY topic_offset DESC) = 1
