-- Open alerts of [2026-07-14 07:30, 2026-07-15 07:30) by client country and merchant category.
WITH a AS (
  SELECT a.*, c.country, m.category
  FROM fraud_alerts a JOIN bank_clients c ON a.client_id = c.id JOIN merchants m ON a.merchant_id = m.id
  WHERE a.status = 'new' AND a.transaction_date >= TIMESTAMP '2026-07-14 07:30:00'
    AND a.transaction_date < TIMESTAMP '2026-07-15 07:30:00'),
g AS (
  SELECT country, category, count(alert_id) AS n, sum(amount) AS amt,
         CAST(sum(risk_score) * 100 AS BIGINT) AS score_units,
         count(*) FILTER (WHERE alert_level = 'high') AS high, count(*) FILTER (WHERE alert_level = 'medium') AS medium
  FROM a GROUP BY ALL)
SELECT DATE '2026-07-15' AS analysis_date, country, category AS merchant_category, n AS total_alerts,
       CAST(amt AS DECIMAL(15,2)) AS total_amount,
       CAST(((2 * score_units + n) // (2 * n)) * 0.01 AS DECIMAL(3,2)) AS avg_risk_score,
       high AS high_risk_alerts, medium AS medium_risk_alerts, TIMESTAMP '2026-07-15 04:30:00' AS created_at
FROM g
