-- The newest scrape of every post id; ties broken by the other columns, greatest first.
SELECT id, username, desc_image, source_image, created_at, updated_at, full_name, bio,
       followers, following, is_private, is_verified
FROM posts
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY updated_at DESC NULLS LAST, username DESC NULLS LAST,
             desc_image DESC NULLS LAST, source_image DESC NULLS LAST,
             created_at DESC NULLS LAST, full_name DESC NULLS LAST, bio DESC NULLS LAST,
             followers DESC NULLS LAST, following DESC NULLS LAST,
             is_private DESC NULLS LAST, is_verified DESC NULLS LAST
) = 1
