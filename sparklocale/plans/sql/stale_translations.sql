-- Translation rows older than the latest source row of their document.
WITH rows AS (
  SELECT 'posts' AS resource_type, CAST(post_id AS VARCHAR) AS resource_id, locale, updated_at FROM posts
  UNION ALL SELECT 'categories', CAST(category_id AS VARCHAR), locale, updated_at FROM categories
  UNION ALL SELECT 'products', CAST(product_id AS VARCHAR), locale, updated_at FROM products
),
latest AS (SELECT resource_type, resource_id, locale, max(updated_at) AS updated_at FROM rows GROUP BY ALL)
SELECT t.resource_type, t.resource_id, t.locale, s.updated_at AS source_updated_at, t.updated_at AS target_updated_at,
       CAST(floor((epoch_us(s.updated_at) - epoch_us(t.updated_at)) / 1000000) AS BIGINT) AS lag_seconds
FROM latest t JOIN latest s ON s.resource_type = t.resource_type AND s.resource_id = t.resource_id AND s.locale = 'en'
WHERE t.locale IS DISTINCT FROM 'en' AND t.updated_at < s.updated_at
