-- Final set of distinct account rows.
SELECT DISTINCT username, full_name, bio, followers, following, is_private, is_verified
FROM posts
