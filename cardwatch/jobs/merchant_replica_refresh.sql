-- merchants after the valid merchants records of the feed.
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
