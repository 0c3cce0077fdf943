-- Documents queued more than once, and entries naming no stored document.
WITH per_doc AS (SELECT resource_type, resource_id, count(*) AS n_entries FROM pending_entries GROUP BY ALL),
known AS (
  SELECT DISTINCT 'posts' AS resource_type, CAST(post_id AS VARCHAR) AS resource_id FROM posts
  UNION ALL SELECT DISTINCT 'categories', CAST(category_id AS VARCHAR) FROM categories
  UNION ALL SELECT DISTINCT 'products', CAST(product_id AS VARCHAR) FROM products
)
SELECT resource_type, resource_id, 'duplicate' AS issue, n_entries FROM per_doc WHERE n_entries > 1
UNION ALL
SELECT resource_type, resource_id, 'orphan', n_entries FROM per_doc p
WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.resource_type = p.resource_type AND k.resource_id = p.resource_id)
