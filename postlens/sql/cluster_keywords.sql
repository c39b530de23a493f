WITH counts AS (
-- Per given label: dictionary words (stripped, empty dropped) and their counts.
WITH counts AS (
    SELECT username, count(desc_image) AS image_count FROM posts GROUP BY username
), sample AS (
    SELECT c.image_count, p.*
    FROM posts p JOIN counts c ON p.username = c.username
    WHERE c.image_count >= 25
      AND p.desc_image IS NOT NULL
      AND length(trim(p.desc_image, ' ')) > 0
), lab AS (
    SELECT pc.cluster, s.desc_image FROM sample s JOIN post_clusters pc ON s.id = pc.id
), pieces AS (
    SELECT cluster, unnest(string_split(regexp_replace(lower(regexp_replace(desc_image, '[^a-zA-Z \t\n\x0B\f\r]', '', 'g')), '\A[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+\z', '', 'g'), ' ')) AS word FROM lab
), stripped AS (
    SELECT cluster, regexp_replace(word, '\A[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+\z', '', 'g') AS word FROM pieces
)
SELECT cluster, word, count(*) AS count FROM stripped WHERE word <> '' GROUP BY cluster, word
), sums AS (
  SELECT cluster, word, count AS a,
         sum(count) OVER (PARTITION BY word) - count AS b,
         sum(count) OVER (PARTITION BY cluster) AS size,
         sum(count) OVER () AS total
  FROM counts
), scored AS (
  SELECT *, 2 * (a * ln(a * total / (size * (a + b)))
    + CASE WHEN b > 0 THEN b * ln(b * total / ((total - size) * (a + b))) ELSE 0 END) AS score
  FROM sums WHERE a * (total - size) > b * size
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cluster ORDER BY round(score, 7) DESC, a DESC, word) AS rank
  FROM scored
)
SELECT cluster, rank, word, a AS count, score FROM ranked WHERE rank <= 20
