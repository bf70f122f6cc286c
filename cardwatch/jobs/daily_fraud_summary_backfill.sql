-- The summary mart for every daily run from 2026-06-01 to 2026-09-05 (04:30 UTC each).
WITH days AS (SELECT d::DATE AS day FROM range(DATE '2026-06-01', DATE '2026-09-06', INTERVAL 1 DAY) t(d)),
a AS (
  SELECT a.*, c.country, m.category, d.day
  FROM fraud_alerts a JOIN bank_clients c ON a.client_id = c.id JOIN merchants m ON a.merchant_id = m.id
  JOIN days d ON a.transaction_date >= d.day - INTERVAL 1 DAY + INTERVAL '7 hours 30 minutes'
             AND a.transaction_date < d.day + INTERVAL '7 hours 30 minutes'
  WHERE a.status = 'new'),
g AS (
  SELECT day, country, category, count(alert_id) AS n, sum(amount) AS amt,
         CAST(sum(risk_score) * 100 AS BIGINT) AS score_units,
         count(*) FILTER (WHERE alert_level = 'high') AS high, count(*) FILTER (WHERE alert_level = 'medium') AS medium
  FROM a GROUP BY ALL)
SELECT day AS analysis_date, country, category AS merchant_category, n AS total_alerts,
       CAST(amt AS DECIMAL(15,2)) AS total_amount,
       CAST(((2 * score_units + n) // (2 * n)) * 0.01 AS DECIMAL(3,2)) AS avg_risk_score,
       high AS high_risk_alerts, medium AS medium_risk_alerts, day + INTERVAL '4 hours 30 minutes' AS created_at
FROM g
