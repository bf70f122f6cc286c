-- Sorted distinct card type ids.
SELECT list_sort(list_distinct(list(id) FILTER (WHERE id IS NOT NULL))) AS ids FROM card_types
