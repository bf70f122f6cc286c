-- Scoring with threshold 100000.00, night hours 22-04 and weights 0.40 / 0.60.
WITH recs AS (SELECT DISTINCT * FROM payment_stream WHERE __deleted = 'false'),
conf AS (
  SELECT *, CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}')
                 THEN try_cast(replace(transaction_date, 'T', ' ') AS TIMESTAMP) END AS ts
  FROM recs),
f AS (SELECT *, coalesce(amount > 100000.00, false) AS ha, coalesce(hour(ts) IN (22, 23, 0, 1, 2, 3, 4), false) AS nt FROM conf)
SELECT topic_partition, topic_offset, id,
       CAST((CASE WHEN ha THEN 0.40 ELSE 0 END) + (CASE WHEN nt THEN 0.60 ELSE 0 END) AS DECIMAL(3,2)) AS risk_score,
       CASE WHEN ha AND nt THEN 'high_amount,night_time' WHEN ha THEN 'high_amount' WHEN nt THEN 'night_time' ELSE '' END AS risk_reasons,
       CASE WHEN ha AND nt THEN 'high' WHEN ha OR nt THEN 'medium' ELSE 'low' END AS alert_level
FROM f
