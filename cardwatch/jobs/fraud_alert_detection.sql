-- Alerts raised by live records, before store validation.
WITH recs AS (SELECT DISTINCT * FROM payment_stream WHERE __deleted = 'false'),
conf AS (
  SELECT *, CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}')
                 THEN try_cast(replace(transaction_date, 'T', ' ') AS TIMESTAMP) END AS ts
  FROM recs),
f AS (SELECT *, coalesce(amount > 50000.00, false) AS ha, coalesce(hour(ts) BETWEEN 0 AND 6, false) AS nt FROM conf)
SELECT topic_partition, topic_offset, id AS transaction_id, client_id, card_id, amount, merchant_id,
       ts AS transaction_date,
       CAST((CASE WHEN ha THEN 0.50 ELSE 0 END) + (CASE WHEN nt THEN 0.50 ELSE 0 END) AS DECIMAL(3,2)) AS risk_score,
       CASE WHEN ha AND nt THEN 'high_amount,night_time' WHEN ha THEN 'high_amount' ELSE 'night_time' END AS risk_reasons,
       CASE WHEN ha AND nt THEN 'high' ELSE 'medium' END AS alert_level,
       'new' AS status
FROM f WHERE ha OR nt
