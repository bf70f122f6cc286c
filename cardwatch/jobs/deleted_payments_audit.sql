-- Ids whose latest record deletes them, with the latest delete record's values.
WITH recs AS (SELECT DISTINCT * FROM payment_stream),
last AS (SELECT * FROM recs QUALIFY row_number() OVER (PARTITION BY id ORDER BY topic_offset DESC) = 1),
del AS (SELECT * FROM recs WHERE __deleted = 'true'
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY topic_offset DESC) = 1)
SELECT l.id, d.ingested_at AS deleted_at, d.amount AS last_amount, d.status AS last_status
FROM last l LEFT JOIN del d ON l.id = d.id
WHERE l.__deleted IS NULL OR l.__deleted = 'true'
