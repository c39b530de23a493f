-- Sample rows with the given label of their id, null when it has none.
WITH counts AS (
    SELECT username, count(desc_image) AS image_count FROM posts GROUP BY username
), sample AS (
    SELECT c.image_count, p.*
    FROM posts p JOIN counts c ON p.username = c.username
    WHERE c.image_count >= 25
      AND p.desc_image IS NOT NULL
      AND length(trim(p.desc_image, ' ')) > 0
)
SELECT s.id, s.username, s.desc_image, s.source_image, s.created_at, s.updated_at,
       s.full_name, s.bio, s.followers, s.following, s.is_private, s.is_verified,
       pc.cluster
FROM sample s LEFT JOIN post_clusters pc ON s.id = pc.id
