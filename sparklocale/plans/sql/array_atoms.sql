-- One atom per variant element and localized leaf, addressed by 0-based index.
WITH elems AS (
  SELECT product_id, locale, i, variants[i] AS v
  FROM (SELECT *, generate_subscripts(variants, 1) AS i FROM products)
)
SELECT product_id, locale, 'variants' AS field, '/' || (i - 1) || '/' || leaf AS pointer, value
FROM (
  SELECT product_id, locale, i, 'title' AS leaf, v.title AS value FROM elems
  UNION ALL SELECT product_id, locale, i, 'description', v.description FROM elems
)
WHERE value IS NOT NULL AND value <> ''
