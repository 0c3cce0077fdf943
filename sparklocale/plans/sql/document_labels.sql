-- Each document row's label: title or name of its latest row.
WITH rows AS (
  SELECT 'posts' AS resource_type, CAST(post_id AS VARCHAR) AS resource_id, locale, updated_at, title AS label FROM posts
  UNION ALL SELECT 'categories', CAST(category_id AS VARCHAR), locale, updated_at, name FROM categories
  UNION ALL SELECT 'products', CAST(product_id AS VARCHAR), locale, updated_at, name FROM products
)
SELECT resource_type, resource_id, locale, label FROM (
  SELECT *, row_number() OVER (PARTITION BY resource_type, resource_id, locale ORDER BY updated_at DESC) AS rn FROM rows
) WHERE rn = 1
