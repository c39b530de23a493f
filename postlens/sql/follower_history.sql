-- Per named account and follower count: first and last scrape showing it.
SELECT username, followers, min(updated_at) AS first_seen, max(updated_at) AS last_seen,
       count(*) AS rows
FROM posts
WHERE username IS NOT NULL
GROUP BY username, followers
