-- Trailing-day alerts (any status) per card type.
WITH a AS (
  SELECT k.card_type_id, a.amount, a.alert_level FROM fraud_alerts a JOIN cards k ON a.card_id = k.id
  WHERE a.transaction_date >= TIMESTAMP '2026-07-14 07:30:00' AND a.transaction_date < TIMESTAMP '2026-07-15 07:30:00'),
g AS (SELECT card_type_id, count(*) AS n, CAST(sum(amount) * 100 AS HUGEINT) AS u, max(amount) AS mx,
             count(*) FILTER (WHERE alert_level = 'high') AS high FROM a GROUP BY 1)
SELECT card_type_id, n AS total_alerts,
       CAST(CASE WHEN u < 0 THEN -((2 * (-u) + n) // (2 * n)) * 0.01 ELSE ((2 * u + n) // (2 * n)) * 0.01 END AS DECIMAL(15,2))
         AS avg_fraud_amount,
       mx AS max_fraud_amount, high AS high_risk_alerts
FROM g
