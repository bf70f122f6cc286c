-- Each alert against the current payment it names.
WITH recs AS (SELECT DISTINCT * FROM payment_stream),
conf AS (
  SELECT *, CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}')
                 THEN try_cast(replace(transaction_date, 'T', ' ') AS TIMESTAMP) END AS ts
  FROM recs),
cur AS (SELECT * FROM conf QUALIFY row_number() OVER (PARTITION BY id ORDER BY topic_offset DESC) = 1),
pay AS (SELECT * FROM cur WHERE NOT (__deleted IS NULL OR __deleted = 'true'))
SELECT a.alert_id, a.transaction_id,
       CASE WHEN p.id IS NULL THEN 'missing'
            WHEN a.amount IS NOT DISTINCT FROM p.amount AND a.transaction_date IS NOT DISTINCT FROM p.ts THEN 'same'
            ELSE 'changed' END AS match_state
FROM fraud_alerts a LEFT JOIN pay p ON a.transaction_id = p.id
