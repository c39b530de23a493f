WITH active AS (
  SELECT username FROM posts WHERE username IS NOT NULL
  GROUP BY username HAVING count(desc_image) >= 25
), labelled AS (
  SELECT CAST(date_trunc('month', p.created_at AT TIME ZONE 'UTC') AS DATE) AS month, c.cluster, p.username
  FROM posts p JOIN active USING (username) JOIN post_clusters c ON c.id = p.id
  WHERE p.desc_image IS NOT NULL AND trim(p.desc_image, ' ') <> ''
), sizes AS (
  SELECT month, count(*) AS size FROM labelled GROUP BY month
)
SELECT s.month, k.cluster, count(l.username) AS posts, count(DISTINCT l.username) AS users,
  count(l.username) / s.size AS share
FROM sizes s CROSS JOIN (SELECT DISTINCT cluster FROM labelled) k
LEFT JOIN labelled l ON l.month = s.month AND l.cluster = k.cluster
GROUP BY s.month, k.cluster, s.size
