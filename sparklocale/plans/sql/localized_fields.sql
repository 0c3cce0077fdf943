-- Posts rows projected to the fields with a localized leaf, in declaration order.
SELECT post_id, locale, title, slug, content, external_url, og_image, meta_description, seo, layout
FROM posts
