-- Rounds of 20 entries in queue order; every entry handed out once.
WITH q AS (SELECT entry_id, row_number() OVER (ORDER BY updated_at, resource_type, resource_id, entry_id) - 1 AS o FROM pending_entries)
SELECT entry_id, CAST(o // 20 AS INTEGER) AS round, CAST(o % 20 AS INTEGER) AS position FROM q
