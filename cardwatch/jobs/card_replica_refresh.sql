-- cards after the valid cards records of the feed.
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
