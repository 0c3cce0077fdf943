-- Stored rows (latest per id and locale) breaking required and length rules.
WITH lp AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY post_id, locale ORDER BY updated_at DESC) AS rn FROM posts) WHERE rn = 1),
vals AS (
  SELECT 'posts' AS resource_type, CAST(post_id AS VARCHAR) AS resource_id, locale, 'title' AS field, '' AS pointer, title AS v, true AS req, 3 AS lo, 160 AS hi FROM lp
  UNION ALL SELECT 'posts', CAST(post_id AS VARCHAR), locale, 'slug', '', slug, false, NULL, 120 FROM lp
  UNION ALL SELECT 'posts', CAST(post_id AS VARCHAR), locale, 'meta_description', '', meta_description, false, NULL, 300 FROM lp
  UNION ALL SELECT 'posts', CAST(post_id AS VARCHAR), locale, 'seo', '/meta_title', seo.meta_title, false, NULL, 70 FROM lp WHERE seo IS NOT NULL
  UNION ALL SELECT 'posts', CAST(post_id AS VARCHAR), locale, 'layout', '/' || (i - 1) || '/cta_label', layout[i].cta_label, false, NULL, 40
    FROM (SELECT *, generate_subscripts(layout, 1) AS i FROM lp) WHERE layout[i].block_type = 'hero'
  UNION ALL SELECT 'categories', CAST(category_id AS VARCHAR), locale, 'name', '', name, true, 1, 80 FROM categories
  UNION ALL SELECT 'products', CAST(product_id AS VARCHAR), locale, 'name', '', name, true, 2, 120 FROM products
  UNION ALL SELECT 'products', CAST(product_id AS VARCHAR), locale, 'variants', '/' || (i - 1) || '/title', variants[i].title, false, NULL, 80
    FROM (SELECT *, generate_subscripts(variants, 1) AS i FROM products)
)
SELECT resource_type, resource_id, locale, field, pointer, 'required' AS rule, CAST(NULL AS INTEGER) AS actual FROM vals WHERE req AND (v IS NULL OR v = '')
UNION ALL
SELECT resource_type, resource_id, locale, field, pointer, 'min_length', CAST(length(v) AS INTEGER) FROM vals WHERE v <> '' AND lo IS NOT NULL AND length(v) < lo
UNION ALL
SELECT resource_type, resource_id, locale, field, pointer, 'max_length', CAST(length(v) AS INTEGER) FROM vals WHERE v <> '' AND hi IS NOT NULL AND length(v) > hi
