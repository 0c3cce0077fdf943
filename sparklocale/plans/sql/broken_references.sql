-- Relationship values naming no stored document.
SELECT DISTINCT * FROM (
  SELECT 'posts' AS resource_type, post_id AS resource_id, 'category_id' AS field, category_id AS target_id
  FROM posts WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM categories)
  UNION ALL
  SELECT 'categories', category_id, 'parent_id', parent_id
  FROM categories WHERE parent_id IS NOT NULL AND parent_id NOT IN (SELECT category_id FROM categories)
  UNION ALL
  SELECT 'posts', post_id, 'related_ids', t
  FROM (SELECT post_id, unnest(related_ids) AS t FROM posts)
  WHERE t IS NOT NULL AND t NOT IN (SELECT post_id FROM posts)
)
