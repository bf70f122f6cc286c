-- bank_clients after the valid clients records of the feed: latest per id wins, deletes remove.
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
