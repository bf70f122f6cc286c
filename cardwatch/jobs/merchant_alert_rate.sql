-- Current payments and stored alerts per merchant.
WITH recs AS (SELECT DISTINCT * FROM payment_stream),
cur AS (SELECT * FROM recs QUALIFY row_number() OVER (PARTITION BY id ORDER BY topic_offset DESC) = 1),
p AS (SELECT merchant_id, count(*) AS payments FROM cur
      WHERE NOT (__deleted IS NULL OR __deleted = 'true') AND merchant_id IS NOT NULL GROUP BY 1),
a AS (SELECT merchant_id, count(*) AS alerts FROM fraud_alerts WHERE merchant_id IS NOT NULL GROUP BY 1),
j AS (SELECT coalesce(p.merchant_id, a.merchant_id) AS merchant_id, coalesce(payments, 0) AS payments,
             coalesce(alerts, 0) AS alerts FROM p FULL JOIN a ON p.merchant_id = a.merchant_id)
SELECT merchant_id, payments, alerts,
       CAST(CASE WHEN payments > 0 THEN ((2 * alerts * 10000 + payments) // (2 * payments)) * 0.0001 ELSE 0 END
            AS DECIMAL(20,4)) AS alert_rate
FROM j
