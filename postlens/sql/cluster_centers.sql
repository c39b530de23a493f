-- Mean term-count vector of each given label.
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
), lab AS (
    SELECT s.rid, pc.cluster FROM sample s JOIN post_clusters pc ON s.id = pc.id
), xx AS (
    SELECT l.rid, coalesce(sum(v.n * v.n), 0)::DOUBLE AS xx
    FROM lab l LEFT JOIN vec v ON l.rid = v.rid GROUP BY l.rid
), stats AS (
    SELECT l.cluster, count(*) AS size, sum(x.xx) AS sq
    FROM lab l JOIN xx x ON l.rid = x.rid GROUP BY l.cluster
), ysum AS (
    SELECT l.cluster, v.term, sum(v.n)::DOUBLE AS y
    FROM lab l JOIN vec v ON l.rid = v.rid GROUP BY l.cluster, v.term
)
SELECT y.cluster, y.term, y.y / st.size AS weight
FROM ysum y JOIN stats st ON y.cluster = st.cluster
WHERE y.y <> 0
