-- The ten merchants with the most distinct change records (ties: smaller merchant id).
WITH recs AS (SELECT DISTINCT topic_partition, topic_offset, merchant_id FROM payment_stream WHERE merchant_id IS NOT NULL)
SELECT merchant_id, CAST(count(*) AS DOUBLE) AS records
FROM recs GROUP BY 1 ORDER BY records DESC, merchant_id LIMIT 10
