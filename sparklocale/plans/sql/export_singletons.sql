-- Exposed singletons in 'en': site title and description as scalars, footer link names as a pointer map.
WITH exposed AS (
  SELECT resource_type FROM field_specs GROUP BY resource_type
  HAVING bool_or(exposed) AND bool_or(localized AND leaf_kind <> 'none')
),
rows AS (SELECT * FROM site_globals WHERE locale = 'en' AND 'global:' || global_slug IN (SELECT resource_type FROM exposed)),
links AS (
  SELECT global_slug, '/' || (i - 1) || '/name' AS pointer, links[i].name AS name
  FROM (SELECT *, generate_subscripts(links, 1) AS i FROM rows)
  WHERE links[i].name IS NOT NULL AND links[i].name <> ''
),
fields AS (
  SELECT 'global:' || global_slug AS resource_type, global_slug AS resource_id, 'site_title' AS field, site_title AS value
  FROM rows WHERE global_slug = 'site-settings' AND site_title IS NOT NULL
  UNION ALL
  SELECT 'global:' || global_slug, global_slug, 'site_description', site_description
  FROM rows WHERE global_slug = 'site-settings' AND site_description IS NOT NULL
  UNION ALL
  SELECT 'global:' || global_slug, global_slug, 'links', to_json(map_from_entries(list((pointer, name) ORDER BY pointer)))::VARCHAR
  FROM links WHERE global_slug = 'footer-links' GROUP BY global_slug
)
SELECT resource_type, resource_id, field, value, CAST(NULL AS VARCHAR) AS label FROM fields
