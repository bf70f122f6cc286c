-- Trailing-day current payments per card type.
WITH recs AS (SELECT DISTINCT * FROM payment_stream),
conf AS (
  SELECT *, CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}')
                 THEN try_cast(replace(transaction_date, 'T', ' ') AS TIMESTAMP) END AS ts
  FROM recs),
cur AS (SELECT * FROM conf QUALIFY row_number() OVER (PARTITION BY id ORDER BY topic_offset DESC) = 1)
SELECT k.card_type_id, count(*) AS total_transaction_volume
FROM cur p JOIN cards k ON p.card_id = k.id
WHERE NOT (p.__deleted IS NULL OR p.__deleted = 'true')
  AND p.ts >= TIMESTAMP '2026-07-14 07:30:00' AND p.ts < TIMESTAMP '2026-07-15 07:30:00'
GROUP BY 1
