-- card_types after the valid card_types records of the feed.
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
