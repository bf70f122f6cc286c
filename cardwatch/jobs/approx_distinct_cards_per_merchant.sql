-- Distinct non-NULL cards among each merchant's current payments.
WITH recs AS (SELECT DISTINCT * FROM payment_stream),
cur AS (SELECT * FROM recs QUALIFY row_number() OVER (PARTITION BY id ORDER BY topic_offset DESC) = 1)
SELECT merchant_id, CAST(count(DISTINCT card_id) AS DOUBLE) AS distinct_cards
FROM cur WHERE NOT (__deleted IS NULL OR __deleted = 'true') AND merchant_id IS NOT NULL
GROUP BY 1
