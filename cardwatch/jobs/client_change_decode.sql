-- Clients feed records with a NULL or JSON-object value, decoded.
WITH f AS (SELECT DISTINCT * FROM dimension_feed WHERE topic = 'core.public.clients'),
v AS (SELECT *, record_value IS NULL AS tomb FROM f
      WHERE record_value IS NULL OR (json_valid(record_value) AND json_type(record_value) = 'OBJECT'))
SELECT topic_partition, topic_offset, try_cast(json_extract_string(record_key, '$.id') AS BIGINT) AS id,
       json_extract_string(record_value, '$.last_name') AS last_name,
       json_extract_string(record_value, '$.first_name') AS first_name,
       json_extract_string(record_value, '$.middle_name') AS middle_name,
       json_extract_string(record_value, '$.country') AS country,
       CASE WHEN tomb THEN NULL WHEN json_exists(record_value, '$.created_date')
            THEN try_cast(json_extract_string(record_value, '$.created_date') AS DATE)
            ELSE CAST(ingested_at AS DATE) END AS created_date,
       tomb OR coalesce(json_extract_string(record_value, '$.__deleted') = 'true', false) AS is_deleted,
       tomb AS is_tombstone
FROM v
