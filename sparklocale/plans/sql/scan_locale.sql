-- Posts in 'en' exactly, the latest row per post.
SELECT post_id, locale, title, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY updated_at DESC) AS rn
      FROM posts WHERE locale = 'en')
WHERE rn = 1
