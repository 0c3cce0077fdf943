-- Document rows whose locale is not exactly one of en, fr, es, de, ja.
SELECT DISTINCT * FROM (
  SELECT 'posts' AS resource_type, CAST(post_id AS VARCHAR) AS resource_id, locale, updated_at FROM posts
  UNION ALL SELECT 'categories', CAST(category_id AS VARCHAR), locale, updated_at FROM categories
  UNION ALL SELECT 'products', CAST(product_id AS VARCHAR), locale, updated_at FROM products
  UNION ALL SELECT 'global:' || global_slug, global_slug, locale, updated_at FROM site_globals
)
WHERE locale IS NULL OR locale NOT IN ('en', 'fr', 'es', 'de', 'ja')
