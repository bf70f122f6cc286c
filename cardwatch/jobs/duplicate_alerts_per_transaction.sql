-- Payments with two or more stored alerts.
SELECT transaction_id, count(*) AS alert_count, min(created_at) AS first_created_at, max(created_at) AS last_created_at,
       list_sort(list_distinct(list(alert_level) FILTER (WHERE alert_level IS NOT NULL))) AS levels
FROM fraud_alerts GROUP BY 1 HAVING count(*) >= 2
