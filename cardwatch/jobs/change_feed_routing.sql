-- Distinct feed records of the clients and cards tables.
SELECT DISTINCT split_part(topic, '.', -1) AS target_table, topic_partition, topic_offset, record_key, record_value,
       ingested_at
FROM dimension_feed WHERE split_part(topic, '.', -1) IN ('clients', 'cards')
