WITH tagged AS (
  SELECT p.username, c.cluster,
         unnest(list_distinct(list_transform(
           regexp_extract_all(p.desc_image, '#([\p{L}\p{Nd}_][\p{L}\p{M}\p{Nd}_]*)', 1), lambda t: lower(t)))) AS tag
  FROM posts p LEFT JOIN post_clusters c USING (id)
), labelled AS (
  SELECT tag, cluster, count(*) AS n FROM tagged WHERE cluster IS NOT NULL GROUP BY ALL
), most AS (
  SELECT *, row_number() OVER (PARTITION BY tag ORDER BY n DESC, cluster) AS place FROM labelled
), tags AS (
  SELECT tag, count(*) AS posts, count(DISTINCT username) AS users FROM tagged GROUP BY tag
)
SELECT tag, posts, users, cluster, coalesce(n, 0) AS in_cluster
FROM tags LEFT JOIN (FROM most WHERE place = 1) USING (tag)
