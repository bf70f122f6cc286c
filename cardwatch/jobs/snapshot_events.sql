-- The cards table as snapshot change records.
SELECT 'r' AS op, -1 - id AS seq, * FROM cards
