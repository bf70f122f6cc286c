-- The card-type mart of 2026-07-15 against cards and card types refreshed from the feed.
WITH cur_cards AS (
WITH f AS (SELECT DISTINCT * FROM dimension_feed WHERE topic = 'core.public.cards'),
v AS (SELECT *, try_cast(json_extract_string(record_key, '$.id') AS BIGINT) AS kid, record_value IS NULL AS tomb
      FROM f WHERE record_value IS NULL OR (json_valid(record_value) AND json_type(record_value) = 'OBJECT')),
last AS (SELECT * FROM v WHERE kid IS NOT NULL QUALIFY row_number() OVER (PARTITION BY kid ORDER BY topic_offset DESC) = 1),
up AS (
  SELECT kid AS id,
         try_cast(json_extract_string(record_value, '$.client_id') AS BIGINT) AS client_id,
         try_cast(json_extract_string(record_value, '$.card_type_id') AS BIGINT) AS card_type_id,
         json_extract_string(record_value, '$.card_number') AS card_number,
         json_extract_string(record_value, '$.cvv') AS cvv,
         CASE WHEN json_exists(record_value, '$.issue_date')
              THEN try_cast(json_extract_string(record_value, '$.issue_date') AS DATE)
              ELSE CAST(ingested_at AS DATE) END AS issue_date,
         try_cast(json_extract_string(record_value, '$.expiry_date') AS DATE) AS expiry_date,
         CASE WHEN json_exists(record_value, '$.is_active')
              THEN try_cast(json_extract(record_value, '$.is_active') AS BOOLEAN) ELSE true END AS is_active,
         CASE WHEN json_exists(record_value, '$.daily_limit')
              THEN try_cast(json_extract_string(record_value, '$.daily_limit') AS DECIMAL(15,2))
              ELSE 100000.00 END AS daily_limit,
         CASE WHEN json_exists(record_value, '$.current_daily_spent')
              THEN try_cast(json_extract_string(record_value, '$.current_daily_spent') AS DECIMAL(15,2))
              ELSE 0.00 END AS current_daily_spent
  FROM last WHERE NOT tomb AND coalesce(json_extract_string(record_value, '$.__deleted'), '') <> 'true')
SELECT id, client_id, card_type_id, card_number, cvv, issue_date, expiry_date, is_active, daily_limit,
       current_daily_spent FROM cards WHERE id NOT IN (SELECT kid FROM last)
UNION ALL SELECT * FROM up
),
cur_card_types AS (
WITH f AS (SELECT DISTINCT * FROM dimension_feed WHERE topic = 'core.public.card_types'),
v AS (SELECT *, try_cast(json_extract_string(record_key, '$.id') AS BIGINT) AS kid, record_value IS NULL AS tomb
      FROM f WHERE record_value IS NULL OR (json_valid(record_value) AND json_type(record_value) = 'OBJECT')),
last AS (SELECT * FROM v WHERE kid IS NOT NULL QUALIFY row_number() OVER (PARTITION BY kid ORDER BY topic_offset DESC) = 1),
up AS (
  SELECT kid AS id, json_extract_string(record_value, '$.card_type') AS card_type,
         try_cast(json_extract_string(record_value, '$.max_limit') AS DECIMAL(15,2)) AS max_limit,
         CASE WHEN json_exists(record_value, '$.currency') THEN json_extract_string(record_value, '$.currency')
              ELSE 'RUB' END AS currency
  FROM last WHERE NOT tomb AND coalesce(json_extract_string(record_value, '$.__deleted'), '') <> 'true')
SELECT id, card_type, max_limit, currency FROM card_types WHERE id NOT IN (SELECT kid FROM last)
UNION ALL SELECT * FROM up
)
SELECT * FROM (
WITH recs AS (SELECT DISTINCT * FROM payment_stream),
conf AS (
  SELECT *, CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}')
                 THEN try_cast(replace(transaction_date, 'T', ' ') AS TIMESTAMP) END AS ts
  FROM recs),
cur AS (SELECT * FROM conf QUALIFY row_number() OVER (PARTITION BY id ORDER BY topic_offset DESC) = 1),
pay AS (SELECT * FROM cur WHERE NOT (__deleted IS NULL OR __deleted = 'true')
        AND ts >= TIMESTAMP '2026-07-14 07:30:00' AND ts < TIMESTAMP '2026-07-15 07:30:00'),
vol AS (SELECT k.card_type_id, count(*) AS volume FROM pay p JOIN cur_cards k ON p.card_id = k.id GROUP BY 1),
al AS (
  SELECT k.card_type_id, count(*) AS alerts, CAST(sum(a.amount) * 100 AS HUGEINT) AS amt_units,
         max(a.amount) AS amt_max, count(*) FILTER (WHERE a.alert_level = 'high') AS high
  FROM fraud_alerts a JOIN cur_cards k ON a.card_id = k.id
  WHERE a.transaction_date >= TIMESTAMP '2026-07-14 07:30:00' AND a.transaction_date < TIMESTAMP '2026-07-15 07:30:00'
  GROUP BY 1),
j AS (
  SELECT t.card_type, t.currency, t.max_limit, coalesce(al.alerts, 0) AS alerts, coalesce(vol.volume, 0) AS volume,
         al.amt_units, al.amt_max, coalesce(al.high, 0) AS high
  FROM cur_card_types t LEFT JOIN al ON al.card_type_id = t.id LEFT JOIN vol ON vol.card_type_id = t.id)
SELECT DATE '2026-07-15' AS analysis_date, card_type, currency, max_limit,
       alerts AS total_alerts, volume AS total_transaction_volume,
       CAST(CASE WHEN volume > 0 THEN ((2 * alerts * 10000 + volume) // (2 * volume)) * 0.0001 ELSE 0 END AS DECIMAL(5,4))
         AS fraud_to_transaction_ratio,
       CAST(CASE WHEN alerts = 0 THEN 0
                 WHEN amt_units < 0 THEN -((2 * (-amt_units) + alerts) // (2 * alerts)) * 0.01
                 ELSE ((2 * amt_units + alerts) // (2 * alerts)) * 0.01 END AS DECIMAL(15,2)) AS avg_fraud_amount,
       CAST(coalesce(amt_max, 0) AS DECIMAL(15,2)) AS max_fraud_amount,
       CAST(CASE WHEN alerts > 0 THEN ((2 * high * 10000 + alerts) // (2 * alerts)) * 0.0001 ELSE 0 END AS DECIMAL(5,4))
         AS high_risk_ratio,
       TIMESTAMP '2026-07-15 04:30:00' AS created_at
FROM j
)
