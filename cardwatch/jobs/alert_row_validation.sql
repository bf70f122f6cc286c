-- Alerts the store refuses, with the names of their NULL required columns.
WITH recs AS (SELECT DISTINCT * FROM payment_stream WHERE __deleted = 'false'),
conf AS (
  SELECT *, CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}')
                 THEN try_cast(replace(transaction_date, 'T', ' ') AS TIMESTAMP) END AS ts
  FROM recs),
a AS (SELECT * FROM conf WHERE coalesce(amount > 50000.00, false) OR coalesce(hour(ts) BETWEEN 0 AND 6, false)),
r AS (
  SELECT topic_partition, topic_offset, id AS transaction_id,
         list_filter([CASE WHEN id IS NULL THEN 'transaction_id' END,
                      CASE WHEN client_id IS NULL THEN 'client_id' END,
                      CASE WHEN card_id IS NULL THEN 'card_id' END,
                      CASE WHEN amount IS NULL THEN 'amount' END,
                      CASE WHEN merchant_id IS NULL THEN 'merchant_id' END,
                      CASE WHEN ts IS NULL THEN 'transaction_date' END], lambda x: x IS NOT NULL) AS reasons
  FROM a)
SELECT * FROM r WHERE len(reasons) > 0
