-- The card-type mart for every daily run from 2026-06-01 to 2026-09-05 (04:30 UTC each).
WITH days AS (SELECT d::DATE AS day FROM range(DATE '2026-06-01', DATE '2026-09-06', INTERVAL 1 DAY) t(d)),
recs AS (SELECT DISTINCT * FROM payment_stream),
conf AS (
  SELECT *, CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}')
                 THEN try_cast(replace(transaction_date, 'T', ' ') AS TIMESTAMP) END AS ts
  FROM recs),
cur AS (SELECT * FROM conf QUALIFY row_number() OVER (PARTITION BY id ORDER BY topic_offset DESC) = 1),
pay AS (SELECT p.*, d.day FROM cur p JOIN days d
          ON p.ts >= d.day - INTERVAL 1 DAY + INTERVAL '7 hours 30 minutes' AND p.ts < d.day + INTERVAL '7 hours 30 minutes'
        WHERE NOT (p.__deleted IS NULL OR p.__deleted = 'true')),
vol AS (SELECT day, k.card_type_id, count(*) AS volume FROM pay p JOIN cards k ON p.card_id = k.id GROUP BY 1, 2),
al AS (
  SELECT d.day, k.card_type_id, count(*) AS alerts, CAST(sum(a.amount) * 100 AS HUGEINT) AS amt_units,
         max(a.amount) AS amt_max, count(*) FILTER (WHERE a.alert_level = 'high') AS high
  FROM fraud_alerts a JOIN cards k ON a.card_id = k.id JOIN days d
    ON a.transaction_date >= d.day - INTERVAL 1 DAY + INTERVAL '7 hours 30 minutes'
   AND a.transaction_date < d.day + INTERVAL '7 hours 30 minutes'
  GROUP BY 1, 2),
j AS (
  SELECT d.day, t.card_type, t.currency, t.max_limit, coalesce(al.alerts, 0) AS alerts,
         coalesce(vol.volume, 0) AS volume, al.amt_units, al.amt_max, coalesce(al.high, 0) AS high
  FROM days d CROSS JOIN card_types t
  LEFT JOIN al ON al.card_type_id = t.id AND al.day = d.day
  LEFT JOIN vol ON vol.card_type_id = t.id AND vol.day = d.day)
SELECT day AS analysis_date, card_type, currency, max_limit,
       alerts AS total_alerts, volume AS total_transaction_volume,
       CAST(CASE WHEN volume > 0 THEN ((2 * alerts * 10000 + volume) // (2 * volume)) * 0.0001 ELSE 0 END AS DECIMAL(5,4))
         AS fraud_to_transaction_ratio,
       CAST(CASE WHEN alerts = 0 THEN 0
                 WHEN amt_units < 0 THEN -((2 * (-amt_units) + alerts) // (2 * alerts)) * 0.01
                 ELSE ((2 * amt_units + alerts) // (2 * alerts)) * 0.01 END AS DECIMAL(15,2)) AS avg_fraud_amount,
       CAST(coalesce(amt_max, 0) AS DECIMAL(15,2)) AS max_fraud_amount,
       CAST(CASE WHEN alerts > 0 THEN ((2 * high * 10000 + alerts) // (2 * alerts)) * 0.0001 ELSE 0 END AS DECIMAL(5,4))
         AS high_risk_ratio,
       day + INTERVAL '4 hours 30 minutes' AS created_at
FROM j
