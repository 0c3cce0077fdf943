-- Unique values held by two or more documents in a locale (latest rows).
WITH lp AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY post_id, locale ORDER BY updated_at DESC) AS rn FROM posts) WHERE rn = 1),
vals AS (
  SELECT 'posts' AS resource_type, 'slug' AS field, locale, slug AS value, post_id AS id FROM lp
  UNION ALL SELECT 'products', 'name', locale, name, product_id FROM products
  UNION ALL SELECT 'products', 'sku', locale, sku, product_id FROM products
),
held AS (SELECT DISTINCT * FROM vals WHERE value IS NOT NULL AND value <> '')
SELECT resource_type, field, locale, value, list(CAST(id AS VARCHAR) ORDER BY id) AS ids
FROM held GROUP BY ALL HAVING count(*) > 1
