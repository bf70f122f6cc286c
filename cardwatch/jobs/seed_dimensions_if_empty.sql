-- A non-empty card_types table is returned unchanged.
SELECT * FROM card_types
