-- Nearest given centre of each sample row, ties to the lowest label.
WITH counts AS (
    SELECT username, count(desc_image) AS image_count FROM posts GROUP BY username
), sample AS (
    SELECT c.image_count, p.*, row_number() OVER () AS rid
    FROM posts p JOIN counts c ON p.username = c.username
    WHERE c.image_count >= 25
      AND p.desc_image IS NOT NULL
      AND length(trim(p.desc_image, ' ')) > 0
), pieces AS (
    SELECT rid, id, unnest(string_split(regexp_replace(lower(regexp_replace(desc_image, '[^a-zA-Z \t\n\x0B\f\r]', '', 'g')), '\A[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+\z', '', 'g'), ' ')) AS piece FROM sample
), words AS (
    SELECT rid, id, regexp_replace(piece, '\A[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+\z', '', 'g') AS word FROM pieces
), dict AS (
    SELECT word AS value, count(*) AS cnt FROM words WHERE word <> '' GROUP BY word
), vocab AS (
    SELECT term, sum(cnt) AS corpus_count
    FROM (SELECT unnest(CASE WHEN lower(value) = '' THEN [''] WHEN regexp_replace(lower(value), '[ \t\n\x0B\f\r]+\z', '') = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(regexp_replace(lower(value), '[ \t\n\x0B\f\r]+\z', ''), '[ \t\n\x0B\f\r]') END) AS term, cnt FROM dict)
    GROUP BY term
    QUALIFY row_number() OVER (ORDER BY corpus_count DESC, term) <= 262144
), toks AS (
    SELECT rid, id, unnest(CASE WHEN lower(desc_image) = '' THEN [''] WHEN regexp_replace(lower(desc_image), '[ \t\n\x0B\f\r]+\z', '') = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(regexp_replace(lower(desc_image), '[ \t\n\x0B\f\r]+\z', ''), '[ \t\n\x0B\f\r]') END) AS term FROM sample
), vec AS (
    SELECT rid, id, term, count(*) AS n FROM toks JOIN vocab USING (term) GROUP BY rid, id, term
), xx AS (
    SELECT s.rid, s.id, coalesce(sum(v.n * v.n), 0)::DOUBLE AS xx
    FROM sample s LEFT JOIN vec v ON s.rid = v.rid GROUP BY s.rid, s.id
), cc AS (
    SELECT cluster, sum(weight * weight) AS cc FROM centres GROUP BY cluster
), dots AS (
    SELECT v.rid, c.cluster, sum(v.n * c.weight) AS dot
    FROM vec v JOIN centres c ON v.term = c.term GROUP BY v.rid, c.cluster
), dist AS (
    SELECT x.rid, x.id, cc.cluster,
           greatest(0.0, x.xx + cc.cc - 2 * coalesce(d.dot, 0)) AS d
    FROM xx x CROSS JOIN cc
    LEFT JOIN dots d ON d.rid = x.rid AND d.cluster = cc.cluster
), best AS (
    SELECT rid, min(d) AS dmin FROM dist GROUP BY rid
), nearest AS (
    SELECT dist.rid, dist.id, min(dist.cluster) AS cluster, arg_min(dist.d, dist.cluster) AS distance
    FROM dist JOIN best ON dist.rid = best.rid
    WHERE dist.d - best.dmin <= abs(dist.d) * 1e-9
    GROUP BY dist.rid, dist.id
)
SELECT id, cluster, distance FROM nearest
