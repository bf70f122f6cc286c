-- The hundred clients with the largest alerted amount.
WITH g AS (SELECT client_id, CAST(sum(amount) AS DECIMAL(25,2)) AS total_alert_amount, count(*) AS alert_count
           FROM fraud_alerts GROUP BY 1)
SELECT client_id, total_alert_amount, alert_count,
       CAST(row_number() OVER (ORDER BY total_alert_amount DESC, client_id) AS INTEGER) AS client_rank
FROM g QUALIFY client_rank <= 100
