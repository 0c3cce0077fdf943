-- Backlog per type as of the newest queue entry.
WITH newest AS (SELECT max(updated_at) AS t FROM pending_entries)
SELECT resource_type, count(*) AS n_entries, count(DISTINCT resource_id) AS n_documents,
       min(updated_at) AS oldest,
       CAST(floor((epoch_us(any_value(t)) - epoch_us(min(updated_at))) / 3600000000) AS BIGINT) AS max_age_hours
FROM pending_entries, newest WHERE updated_at <= t GROUP BY resource_type
