-- Distinct enqueueing edits: create, update or autosave of an exposed collection, not by the import.
WITH exposed AS (
  SELECT resource_type FROM field_specs GROUP BY resource_type
  HAVING bool_or(exposed) AND bool_or(localized AND leaf_kind <> 'none')
)
SELECT DISTINCT event_id, resource_type, resource_id, changed_at
FROM change_events
WHERE resource_type IN (SELECT resource_type FROM exposed)
  AND NOT starts_with(resource_type, 'global:')
  AND operation IN ('create', 'update', 'autosave')
  AND origin IS DISTINCT FROM 'import'
