-- The localized key of the seo group; empty and null values skipped.
SELECT DISTINCT post_id, locale, updated_at, 'seo' AS field, '/meta_title' AS pointer, seo.meta_title AS value
FROM posts
WHERE seo.meta_title IS NOT NULL AND seo.meta_title <> ''
