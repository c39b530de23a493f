-- Every named account's profile as of its newest scrape.
SELECT username, full_name, bio, followers, following, is_private, is_verified,
       updated_at AS seen_at
FROM posts
WHERE username IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY username
    ORDER BY updated_at DESC NULLS LAST, full_name DESC NULLS LAST, bio DESC NULLS LAST,
             followers DESC NULLS LAST, following DESC NULLS LAST,
             is_private DESC NULLS LAST, is_verified DESC NULLS LAST
) = 1
