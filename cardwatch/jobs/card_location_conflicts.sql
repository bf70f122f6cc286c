-- Payments at another place than the card's payment just before, at most two hours earlier.
WITH recs AS (SELECT DISTINCT * FROM payment_stream),
conf AS (
  SELECT *, CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}')
                 THEN try_cast(replace(transaction_date, 'T', ' ') AS TIMESTAMP) END AS ts
  FROM recs),
cur AS (SELECT * FROM conf QUALIFY row_number() OVER (PARTITION BY id ORDER BY topic_offset DESC) = 1),
pay AS (SELECT id, merchant_id, card_id, ts FROM cur WHERE NOT (__deleted IS NULL OR __deleted = 'true')),
place AS (SELECT transaction_id AS id, arg_min(location, id) AS location FROM payment_details WHERE location IS NOT NULL GROUP BY transaction_id),
seq AS (SELECT p.id, card_id, ts, location, lag(p.id) OVER w AS previous_id, lag(ts) OVER w AS previous_ts, lag(location) OVER w AS previous_location
        FROM pay p JOIN place USING (id) WHERE card_id IS NOT NULL AND ts IS NOT NULL WINDOW w AS (PARTITION BY card_id ORDER BY ts, p.id))
SELECT id AS payment_id, card_id, ts AS transaction_date, location, previous_id AS previous_payment_id,
       previous_ts AS previous_transaction_date, previous_location
FROM seq WHERE location <> previous_location AND ts <= previous_ts + INTERVAL 2 HOUR
