-- payment_details after the valid records of their change feed.
WITH f AS (SELECT DISTINCT * FROM payment_details_feed WHERE topic = 'core.public.payment_details'),
v AS (SELECT *, try_cast(json_extract_string(record_key, '$.id') AS BIGINT) AS kid, record_value IS NULL AS tomb
      FROM f WHERE record_value IS NULL OR (json_valid(record_value) AND json_type(record_value) = 'OBJECT')),
last AS (SELECT * FROM v WHERE kid IS NOT NULL QUALIFY row_number() OVER (PARTITION BY kid ORDER BY topic_offset DESC) = 1),
up AS (
  SELECT kid AS id, try_cast(json_extract_string(record_value, '$.transaction_id') AS BIGINT) AS transaction_id,
         json_extract_string(record_value, '$.description') AS description,
         json_extract_string(record_value, '$.location') AS location,
         json_extract_string(record_value, '$.device_info') AS device_info,
         json_extract_string(record_value, '$.ip_address') AS ip_address,
         CASE WHEN json_exists(record_value, '$.created_at')
              THEN make_timestamp(try_cast(json_extract_string(record_value, '$.created_at') AS BIGINT) * 1000)
              ELSE ingested_at END AS created_at
  FROM last WHERE NOT tomb AND coalesce(json_extract_string(record_value, '$.__deleted'), '') <> 'true')
SELECT id, transaction_id, description, location, device_info, ip_address, created_at
FROM payment_details WHERE id NOT IN (SELECT kid FROM last)
UNION ALL SELECT * FROM up
