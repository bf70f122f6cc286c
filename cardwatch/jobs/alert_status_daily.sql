-- Stored alerts by store date and status.
SELECT CAST(created_at AS DATE) AS created_date, status, count(*) AS alerts,
       CAST(sum(amount) AS DECIMAL(25,2)) AS total_amount, count(*) FILTER (WHERE alert_level = 'high') AS high_alerts
FROM fraud_alerts GROUP BY 1, 2
