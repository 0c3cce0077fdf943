-- Exposed types with a localized leaf; collections then singletons, by first appearance.
WITH numbered AS (SELECT *, row_number() OVER () AS rn FROM field_specs),
types AS (
  SELECT resource_type, min(rn) AS first_seen
  FROM numbered
  GROUP BY resource_type
  HAVING bool_or(exposed) AND bool_or(localized AND leaf_kind <> 'none')
)
SELECT resource_type,
       CASE WHEN starts_with(resource_type, 'global:') THEN 'singleton' ELSE 'collection' END AS kind,
       CAST(row_number() OVER (ORDER BY starts_with(resource_type, 'global:'), first_seen) - 1 AS INTEGER) AS "order"
FROM types
