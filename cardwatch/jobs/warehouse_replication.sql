-- What the change logs do to each warehouse table, by comparing its ids before and after.
WITH names(table_name, topic) AS (VALUES
  ('bank_clients', 'core.public.clients'), ('merchants', 'core.public.merchants'), ('cards', 'core.public.cards'),
  ('card_types', 'core.public.card_types'), ('payment_details', 'core.public.payment_details')),
before AS (
  SELECT 'bank_clients' AS table_name, id FROM bank_clients UNION ALL SELECT 'merchants', id FROM merchants
  UNION ALL SELECT 'cards', id FROM cards UNION ALL SELECT 'card_types', id FROM card_types
  UNION ALL SELECT 'payment_details', id FROM payment_details),
records AS (
  SELECT DISTINCT table_name, topic_partition, topic_offset, record_key, record_value,
         coalesce(CASE WHEN json_valid(record_value) THEN json_type(record_value) = 'OBJECT' END, false) AS object
  FROM (SELECT * FROM dimension_feed UNION ALL SELECT * FROM payment_details_feed) JOIN names USING (topic)),
changes AS (
  SELECT table_name, try_cast(json_extract_string(record_key, '$.id') AS BIGINT) AS id, topic_offset,
         CASE WHEN object THEN coalesce(json_extract_string(record_value, '$.__deleted') = 'true', false) ELSE true END AS gone
  FROM records WHERE record_value IS NULL OR object
  UNION ALL
  SELECT 'payments', id, topic_offset, __deleted IS NULL OR __deleted = 'true' FROM payment_stream),
final AS (SELECT table_name, id, arg_max(gone, topic_offset) AS gone FROM changes WHERE id IS NOT NULL GROUP BY ALL),
ids AS (
  SELECT coalesce(b.table_name, f.table_name) AS table_name, b.id IS NOT NULL AS was, coalesce(NOT f.gone, b.id IS NOT NULL) AS is_,
         f.id IS NOT NULL AS changed
  FROM before b FULL JOIN final f ON b.table_name = f.table_name AND b.id = f.id),
rejected AS (
  SELECT table_name, count(*) AS n FROM records WHERE record_value IS NOT NULL AND NOT object GROUP BY 1
  UNION ALL
  SELECT 'payments', count(DISTINCT (topic_partition, topic_offset)) FROM payment_stream
  WHERE transaction_date IS NOT NULL
    AND NOT (regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}')
             AND try_cast(replace(transaction_date, 'T', ' ') AS TIMESTAMP) IS NOT NULL))
SELECT t.table_name, count(*) FILTER (WHERE is_) AS rows_after, count(*) FILTER (WHERE is_ AND NOT was) AS inserted_rows,
       count(*) FILTER (WHERE is_ AND was AND changed) AS updated_rows,
       count(*) FILTER (WHERE was AND NOT is_) AS deleted_rows, coalesce(max(r.n), 0) AS quarantined_records
FROM (SELECT table_name FROM names UNION ALL SELECT 'payments') t
LEFT JOIN ids USING (table_name) LEFT JOIN rejected r USING (table_name)
GROUP BY 1
