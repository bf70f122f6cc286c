-- Alerts in day D's mart window stored at or after D 07:00.
WITH a AS (SELECT *, CAST(transaction_date + INTERVAL '16 hours 30 minutes' AS DATE) AS d
           FROM fraud_alerts WHERE transaction_date IS NOT NULL)
SELECT d AS analysis_date, count(*) AS missed_alerts, CAST(sum(amount) AS DECIMAL(25,2)) AS missed_amount
FROM a WHERE created_at >= d + INTERVAL '7 hours'
GROUP BY 1
