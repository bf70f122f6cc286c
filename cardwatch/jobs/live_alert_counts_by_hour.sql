-- Alerts per event hour over all live records with a valid time.
WITH recs AS (SELECT DISTINCT * FROM payment_stream WHERE __deleted = 'false'),
conf AS (
  SELECT *, CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}')
                 THEN try_cast(replace(transaction_date, 'T', ' ') AS TIMESTAMP) END AS ts
  FROM recs),
a AS (SELECT *, coalesce(amount > 50000.00, false) AS ha, hour(ts) BETWEEN 0 AND 6 AS nt
      FROM conf WHERE ts IS NOT NULL)
SELECT date_trunc('hour', ts) AS event_hour, count(*) AS alerts, count(*) FILTER (WHERE ha AND nt) AS high_alerts,
       CAST(sum(amount) AS DECIMAL(25,2)) AS total_amount
FROM a WHERE ha OR nt
GROUP BY 1
