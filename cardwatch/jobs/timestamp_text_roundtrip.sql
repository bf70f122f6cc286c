-- Transit text parsed and formatted back (millisecond precision).
WITH recs AS (SELECT DISTINCT topic_partition, topic_offset, transaction_date FROM payment_stream
              WHERE transaction_date IS NOT NULL),
conf AS (
  SELECT *, CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}')
                 THEN try_cast(replace(transaction_date, 'T', ' ') AS TIMESTAMP) END AS ts
  FROM recs)
SELECT topic_partition, topic_offset, transaction_date AS transaction_date_text, ts AS parsed,
       strftime(ts, '%Y-%m-%dT%H:%M:%S.%g') AS text_back
FROM conf
