-- The hundred documents with the most enqueueing edits.
WITH exposed AS (
  SELECT resource_type FROM field_specs GROUP BY resource_type
  HAVING bool_or(exposed) AND bool_or(localized AND leaf_kind <> 'none')
),
captured AS (
  SELECT DISTINCT event_id, resource_type, resource_id
  FROM change_events
  WHERE resource_type IN (SELECT resource_type FROM exposed)
    AND NOT starts_with(resource_type, 'global:')
    AND operation IN ('create', 'update', 'autosave')
    AND origin IS DISTINCT FROM 'import'
),
counted AS (SELECT resource_type, resource_id, count(*) AS n_edits FROM captured GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY n_edits DESC, resource_type, resource_id) AS INTEGER) AS rank,
       resource_type, resource_id, n_edits
FROM counted
ORDER BY n_edits DESC, resource_type, resource_id
LIMIT 100
