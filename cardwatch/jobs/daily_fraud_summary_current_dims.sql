-- The summary mart of 2026-07-15 against clients and merchants refreshed from the feed.
WITH cur_clients AS (
WITH f AS (SELECT DISTINCT * FROM dimension_feed WHERE topic = 'core.public.clients'),
v AS (SELECT *, try_cast(json_extract_string(record_key, '$.id') AS BIGINT) AS kid, record_value IS NULL AS tomb
      FROM f WHERE record_value IS NULL OR (json_valid(record_value) AND json_type(record_value) = 'OBJECT')),
last AS (SELECT * FROM v WHERE kid IS NOT NULL QUALIFY row_number() OVER (PARTITION BY kid ORDER BY topic_offset DESC) = 1),
up AS (
  SELECT kid AS id,
         json_extract_string(record_value, '$.last_name') AS last_name,
         json_extract_string(record_value, '$.first_name') AS first_name,
         json_extract_string(record_value, '$.middle_name') AS middle_name,
         json_extract_string(record_value, '$.country') AS country,
         CASE WHEN json_exists(record_value, '$.created_date')
              THEN try_cast(json_extract_string(record_value, '$.created_date') AS DATE)
              ELSE CAST(ingested_at AS DATE) END AS created_date
  FROM last WHERE NOT tomb AND coalesce(json_extract_string(record_value, '$.__deleted'), '') <> 'true')
SELECT id, last_name, first_name, middle_name, country, created_date FROM bank_clients
WHERE id NOT IN (SELECT kid FROM last)
UNION ALL SELECT * FROM up
),
cur_merchants AS (
WITH f AS (SELECT DISTINCT * FROM dimension_feed WHERE topic = 'core.public.merchants'),
v AS (SELECT *, try_cast(json_extract_string(record_key, '$.id') AS BIGINT) AS kid, record_value IS NULL AS tomb
      FROM f WHERE record_value IS NULL OR (json_valid(record_value) AND json_type(record_value) = 'OBJECT')),
last AS (SELECT * FROM v WHERE kid IS NOT NULL QUALIFY row_number() OVER (PARTITION BY kid ORDER BY topic_offset DESC) = 1),
up AS (
  SELECT kid AS id, json_extract_string(record_value, '$.name') AS name,
         json_extract_string(record_value, '$.category') AS category,
         json_extract_string(record_value, '$.country') AS country
  FROM last WHERE NOT tomb AND coalesce(json_extract_string(record_value, '$.__deleted'), '') <> 'true')
SELECT id, name, category, country FROM merchants WHERE id NOT IN (SELECT kid FROM last)
UNION ALL SELECT * FROM up
)
SELECT * FROM (
WITH a AS (
  SELECT a.*, c.country, m.category
  FROM fraud_alerts a JOIN cur_clients c ON a.client_id = c.id JOIN cur_merchants m ON a.merchant_id = m.id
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
)
