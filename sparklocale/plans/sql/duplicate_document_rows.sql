-- (type, id, locale) stored more than once, with copies and distinct versions.
WITH rows AS (
  SELECT 'posts' AS resource_type, CAST(post_id AS VARCHAR) AS resource_id, locale, updated_at, hash(p) AS h FROM posts p
  UNION ALL SELECT 'categories', CAST(category_id AS VARCHAR), locale, updated_at, hash(c) FROM categories c
  UNION ALL SELECT 'products', CAST(product_id AS VARCHAR), locale, updated_at, hash(r) FROM products r
  UNION ALL SELECT 'global:' || global_slug, global_slug, locale, updated_at, hash(g) FROM site_globals g
)
SELECT resource_type, resource_id, locale, count(*) AS n_rows, count(DISTINCT h) AS n_versions, max(updated_at) AS kept_updated_at
FROM rows GROUP BY ALL HAVING count(*) > 1
