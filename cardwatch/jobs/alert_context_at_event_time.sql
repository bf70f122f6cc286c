-- Every alert with the client, merchant and card data that held at its payment's time: of the valid feed records
-- up to then the last by offset, else the stored row.
WITH v AS (SELECT DISTINCT topic, topic_offset, ingested_at, record_value, try_cast(json_extract_string(record_key, '$.id') AS BIGINT) AS id,
                  record_value IS NOT NULL AND coalesce(json_extract_string(record_value, '$.__deleted'), '') <> 'true' AS live
           FROM dimension_feed WHERE record_value IS NULL OR (json_valid(record_value) AND json_type(record_value) = 'OBJECT')),
at_client AS (SELECT alert_id, arg_max(v, topic_offset) AS v FROM fraud_alerts JOIN v ON v.id = client_id AND topic = 'core.public.clients'
              AND ingested_at <= transaction_date GROUP BY alert_id),
at_merchant AS (SELECT alert_id, arg_max(v, topic_offset) AS v FROM fraud_alerts JOIN v ON v.id = merchant_id AND topic = 'core.public.merchants'
                AND ingested_at <= transaction_date GROUP BY alert_id),
at_card AS (SELECT alert_id, arg_max(v, topic_offset) AS v FROM fraud_alerts JOIN v ON v.id = card_id AND topic = 'core.public.cards'
            AND ingested_at <= transaction_date GROUP BY alert_id),
carded AS (
  SELECT a.*, CASE WHEN k.v IS NULL THEN c.card_type_id WHEN k.v.live THEN
              try_cast(json_extract_string(k.v.record_value, '$.card_type_id') AS BIGINT) END AS card_type_id,
         CASE WHEN k.v IS NULL THEN c.is_active WHEN k.v.live THEN CASE WHEN json_exists(k.v.record_value, '$.is_active')
              THEN try_cast(json_extract(k.v.record_value, '$.is_active') AS BOOLEAN) ELSE true END END AS card_is_active,
         CASE WHEN k.v IS NULL THEN c.daily_limit WHEN k.v.live THEN CASE WHEN json_exists(k.v.record_value, '$.daily_limit')
              THEN try_cast(json_extract_string(k.v.record_value, '$.daily_limit') AS DECIMAL(15,2)) ELSE 100000.00 END END AS card_daily_limit
  FROM fraud_alerts a LEFT JOIN at_card k USING (alert_id) LEFT JOIN cards c ON c.id = a.card_id),
at_type AS (SELECT alert_id, arg_max(v, topic_offset) AS v FROM carded JOIN v ON v.id = card_type_id AND topic = 'core.public.card_types'
            AND ingested_at <= transaction_date GROUP BY alert_id)
SELECT a.alert_id, a.transaction_date, a.amount, a.alert_level, a.status,
       CASE WHEN c.v IS NULL THEN bc.country WHEN c.v.live THEN json_extract_string(c.v.record_value, '$.country') END AS client_country,
       CASE WHEN m.v IS NULL THEN bm.category WHEN m.v.live THEN json_extract_string(m.v.record_value, '$.category') END AS merchant_category,
       CASE WHEN m.v IS NULL THEN bm.country WHEN m.v.live THEN json_extract_string(m.v.record_value, '$.country') END AS merchant_country,
       CASE WHEN t.v IS NULL THEN bt.card_type WHEN t.v.live THEN json_extract_string(t.v.record_value, '$.card_type') END AS card_type,
       a.card_is_active, a.card_daily_limit
FROM carded a
LEFT JOIN at_client c USING (alert_id) LEFT JOIN bank_clients bc ON bc.id = a.client_id
LEFT JOIN at_merchant m USING (alert_id) LEFT JOIN merchants bm ON bm.id = a.merchant_id
LEFT JOIN at_type t USING (alert_id) LEFT JOIN card_types bt ON bt.id = a.card_type_id
