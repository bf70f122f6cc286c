-- Current payments with a valid time by hour of day.
WITH recs AS (SELECT DISTINCT * FROM payment_stream),
conf AS (
  SELECT *, CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}')
                 THEN try_cast(replace(transaction_date, 'T', ' ') AS TIMESTAMP) END AS ts
  FROM recs),
cur AS (SELECT * FROM conf QUALIFY row_number() OVER (PARTITION BY id ORDER BY topic_offset DESC) = 1)
SELECT CAST(hour(ts) AS INTEGER) AS hour, count(*) AS payments, CAST(sum(amount) AS DECIMAL(25,2)) AS total_amount,
       count(*) FILTER (WHERE amount > 50000.00) AS high_amount_payments, hour(ts) BETWEEN 0 AND 6 AS night
FROM cur WHERE NOT (__deleted IS NULL OR __deleted = 'true') AND ts IS NOT NULL
GROUP BY 1, 5
