-- Per given label: profile words with at least 0.1% of its occurrences, exact counts.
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
), counted AS (
    SELECT cluster, word, count(*) AS count FROM pieces GROUP BY cluster, word
), totals AS (
    SELECT cluster, sum(count) AS total FROM counted GROUP BY cluster
)
SELECT c.cluster, c.word, c.count
FROM counted c JOIN totals t ON c.cluster = t.cluster
WHERE c.count >= 0.001 * t.total
