-- Status changes between consecutive live records of an id.
WITH recs AS (SELECT DISTINCT id, topic_offset, status FROM payment_stream WHERE __deleted = 'false'),
p AS (SELECT id, lag(status) OVER w AS from_status, status AS to_status,
             row_number() OVER w AS rn
      FROM recs WINDOW w AS (PARTITION BY id ORDER BY topic_offset))
SELECT from_status, to_status, count(*) AS transitions
FROM p WHERE rn > 1 AND from_status IS DISTINCT FROM to_status
GROUP BY ALL
