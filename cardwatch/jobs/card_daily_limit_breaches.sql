-- Card days whose completed or pending current payments exceed the card's daily limit.
WITH recs AS (SELECT DISTINCT * FROM payment_stream),
conf AS (
  SELECT *, CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}')
                 THEN try_cast(replace(transaction_date, 'T', ' ') AS TIMESTAMP) END AS ts
  FROM recs),
cur AS (SELECT * FROM conf QUALIFY row_number() OVER (PARTITION BY id ORDER BY topic_offset DESC) = 1),
spent AS (
  SELECT card_id, CAST(ts AS DATE) AS payment_day, count(*) AS payments, CAST(sum(amount) AS DECIMAL(25,2)) AS spent
  FROM cur
  WHERE NOT (__deleted IS NULL OR __deleted = 'true') AND status IN ('completed', 'pending')
    AND card_id IS NOT NULL AND ts IS NOT NULL AND amount IS NOT NULL
  GROUP BY 1, 2)
SELECT s.card_id, c.client_id, s.payment_day, s.payments, s.spent, c.daily_limit,
       CAST(s.spent - c.daily_limit AS DECIMAL(25,2)) AS excess
FROM spent s JOIN cards c ON s.card_id = c.id
WHERE c.daily_limit IS NOT NULL AND s.spent > c.daily_limit
