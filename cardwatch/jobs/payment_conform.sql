-- Every distinct record typed, with delete and rejected-date flags.
WITH recs AS (SELECT DISTINCT * FROM payment_stream),
conf AS (
  SELECT *, CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}')
                 THEN try_cast(replace(transaction_date, 'T', ' ') AS TIMESTAMP) END AS ts
  FROM recs)
SELECT topic_partition, topic_offset, id, client_id, merchant_id, card_id, amount, currency,
       ts AS transaction_date, status,
       (__deleted IS NULL OR __deleted = 'true') AS is_deleted,
       (transaction_date IS NOT NULL AND ts IS NULL) AS date_rejected,
       ingested_at
FROM conf
