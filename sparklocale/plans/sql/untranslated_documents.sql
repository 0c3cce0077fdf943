-- Source documents whose 'fr' translation is missing or has an empty label.
WITH rows AS (
  SELECT 'posts' AS resource_type, CAST(post_id AS VARCHAR) AS resource_id, locale, updated_at, title AS label FROM posts
  UNION ALL SELECT 'categories', CAST(category_id AS VARCHAR), locale, updated_at, name FROM categories
  UNION ALL SELECT 'products', CAST(product_id AS VARCHAR), locale, updated_at, name FROM products
),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY resource_type, resource_id, locale ORDER BY updated_at DESC) AS rn FROM rows) WHERE rn = 1),
src AS (SELECT resource_type, resource_id FROM latest WHERE locale = 'en')
SELECT s.resource_type, s.resource_id,
       CASE WHEN t.resource_id IS NULL THEN 'missing' ELSE 'empty_label' END AS reason
FROM src s LEFT JOIN latest t ON t.resource_type = s.resource_type AND t.resource_id = s.resource_id AND t.locale = 'fr'
WHERE t.resource_id IS NULL OR t.label IS NULL OR trim(t.label) = ''
