-- Alerts that each stricter pair of amount threshold and last night hour keeps.
WITH s AS (SELECT CAST(t AS DECIMAL(15,2)) AS amount_threshold, CAST(h AS INTEGER) AS last_night_hour
           FROM unnest([50000, 75000, 100000, 150000, 200000]) x(t), unnest([2, 4, 6]) y(h)),
g AS (
  SELECT amount_threshold, last_night_hour, count(a.alert_id) AS n,
         count(*) FILTER (WHERE status = 'confirmed') AS c, count(*) FILTER (WHERE status = 'false_positive') AS f
  FROM s LEFT JOIN fraud_alerts a ON a.amount > amount_threshold OR hour(a.transaction_date) <= last_night_hour
  GROUP BY ALL),
t AS (SELECT count(*) FILTER (WHERE status = 'confirmed') AS total FROM fraud_alerts)
SELECT amount_threshold, last_night_hour, n AS kept_alerts, c AS kept_confirmed, f AS kept_false_positives,
       CAST(CASE WHEN c + f = 0 THEN 0 ELSE ((20000 * c + c + f) // (2 * (c + f))) * 0.0001 END AS DECIMAL(5,4)) AS confirmed_ratio,
       CAST(CASE WHEN total = 0 THEN 0 ELSE ((20000 * c + total) // (2 * total)) * 0.0001 END AS DECIMAL(5,4)) AS recall_ratio
FROM g, t
