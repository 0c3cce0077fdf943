-- Leaves declared for each block's own tag, keeping the element's original index.
WITH elems AS (
  SELECT post_id, locale, updated_at, i, layout[i] AS b
  FROM (SELECT *, generate_subscripts(layout, 1) AS i FROM posts)
),
leaves AS (
  SELECT post_id, locale, updated_at, i, b.block_type AS block_type, 'heading' AS leaf, b.heading AS value FROM elems WHERE b.block_type IN ('hero', 'quote')
  UNION ALL SELECT post_id, locale, updated_at, i, b.block_type, 'subheading', b.subheading FROM elems WHERE b.block_type = 'hero'
  UNION ALL SELECT post_id, locale, updated_at, i, b.block_type, 'cta_label', b.cta_label FROM elems WHERE b.block_type = 'hero'
  UNION ALL SELECT post_id, locale, updated_at, i, b.block_type, 'message', b.message FROM elems WHERE b.block_type IN ('callout', 'quote')
)
SELECT DISTINCT post_id, locale, updated_at, '/' || (i - 1) || '/' || leaf AS pointer, block_type, value
FROM leaves
WHERE value IS NOT NULL AND value <> ''
