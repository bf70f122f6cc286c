-- Clients reachable from each other through cards that several clients used.
WITH RECURSIVE cur AS (
  SELECT * FROM payment_stream QUALIFY row_number() OVER (PARTITION BY id ORDER BY topic_offset DESC) = 1),
users AS (
  SELECT card_id, client_id FROM cur WHERE __deleted = 'false' AND card_id IS NOT NULL AND client_id IS NOT NULL
  UNION SELECT id, client_id FROM cards WHERE id IS NOT NULL AND client_id IS NOT NULL),
links AS (SELECT DISTINCT a.client_id AS a, b.client_id AS b FROM users a JOIN users b USING (card_id)
          WHERE a.client_id <> b.client_id),
reach AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a),
groups AS (SELECT a AS client_id, least(a, min(b)) AS group_id FROM reach GROUP BY a)
SELECT client_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM groups
