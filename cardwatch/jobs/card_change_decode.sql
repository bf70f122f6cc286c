-- Cards feed records with a NULL or JSON-object value, decoded with defaults for absent fields.
WITH f AS (SELECT DISTINCT * FROM dimension_feed WHERE topic = 'core.public.cards'),
v AS (SELECT *, record_value IS NULL AS tomb FROM f
      WHERE record_value IS NULL OR (json_valid(record_value) AND json_type(record_value) = 'OBJECT'))
SELECT topic_partition, topic_offset, try_cast(json_extract_string(record_key, '$.id') AS BIGINT) AS id,
       try_cast(json_extract_string(record_value, '$.client_id') AS BIGINT) AS client_id,
       try_cast(json_extract_string(record_value, '$.card_type_id') AS BIGINT) AS card_type_id,
       json_extract_string(record_value, '$.card_number') AS card_number,
       json_extract_string(record_value, '$.cvv') AS cvv,
       CASE WHEN tomb THEN NULL WHEN json_exists(record_value, '$.issue_date')
            THEN try_cast(json_extract_string(record_value, '$.issue_date') AS DATE)
            ELSE CAST(ingested_at AS DATE) END AS issue_date,
       try_cast(json_extract_string(record_value, '$.expiry_date') AS DATE) AS expiry_date,
       CASE WHEN tomb THEN NULL WHEN json_exists(record_value, '$.is_active')
            THEN try_cast(json_extract(record_value, '$.is_active') AS BOOLEAN) ELSE true END AS is_active,
       CASE WHEN tomb THEN NULL WHEN json_exists(record_value, '$.daily_limit')
            THEN try_cast(json_extract_string(record_value, '$.daily_limit') AS DECIMAL(15,2))
            ELSE 100000.00 END AS daily_limit,
       CASE WHEN tomb THEN NULL WHEN json_exists(record_value, '$.current_daily_spent')
            THEN try_cast(json_extract_string(record_value, '$.current_daily_spent') AS DECIMAL(15,2))
            ELSE 0.00 END AS current_daily_spent,
       tomb OR coalesce(json_extract_string(record_value, '$.__deleted') = 'true', false) AS is_deleted,
       tomb AS is_tombstone
FROM v
