-- Top-level localized scalars of posts: null skipped, '' kept, exact copies once.
SELECT DISTINCT post_id, locale, updated_at, field, '' AS pointer, value
FROM (
  SELECT post_id, locale, updated_at, 'title' AS field, title AS value FROM posts
  UNION ALL SELECT post_id, locale, updated_at, 'slug', slug FROM posts
  UNION ALL SELECT post_id, locale, updated_at, 'external_url', external_url FROM posts
  UNION ALL SELECT post_id, locale, updated_at, 'og_image', og_image FROM posts
  UNION ALL SELECT post_id, locale, updated_at, 'meta_description', meta_description FROM posts
)
WHERE value IS NOT NULL
