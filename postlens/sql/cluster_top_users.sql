WITH mix AS (
-- Labelled sample rows per (username, cluster).
WITH counts AS (
    SELECT username, count(desc_image) AS image_count FROM posts GROUP BY username
), sample AS (
    SELECT c.image_count, p.*
    FROM posts p JOIN counts c ON p.username = c.username
    WHERE c.image_count >= 25
      AND p.desc_image IS NOT NULL
      AND length(trim(p.desc_image, ' ')) > 0
)
SELECT s.username, pc.cluster, count(*) AS posts
FROM sample s JOIN post_clusters pc ON s.id = pc.id
GROUP BY s.username, pc.cluster
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cluster ORDER BY posts DESC, username) AS rank,
         sum(posts) OVER (PARTITION BY cluster) AS size
  FROM mix
)
SELECT cluster, rank, username, posts, posts / size AS share
FROM ranked WHERE rank <= 10
