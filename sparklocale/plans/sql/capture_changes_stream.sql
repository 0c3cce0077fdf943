-- The queue the edit stream maintains: latest enqueueing edit per document.
WITH exposed AS (
  SELECT resource_type FROM field_specs GROUP BY resource_type
  HAVING bool_or(exposed) AND bool_or(localized AND leaf_kind <> 'none')
),
captured AS (
  SELECT DISTINCT event_id, resource_type, resource_id, changed_at
  FROM change_events
  WHERE resource_type IN (SELECT resource_type FROM exposed)
    AND NOT starts_with(resource_type, 'global:')
    AND operation IN ('create', 'update', 'autosave')
    AND origin IS DISTINCT FROM 'import'
)
SELECT resource_type, resource_id, max(changed_at) AS updated_at
FROM captured GROUP BY resource_type, resource_id
