-- Term counts of each sample row from its dictionary words.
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
), cvocab AS (
    SELECT value AS term FROM dict
    QUALIFY row_number() OVER (ORDER BY cnt DESC, value) <= 262144
)
SELECT id, word AS term, count(*) AS n
FROM words JOIN cvocab ON words.word = cvocab.term
GROUP BY rid, id, word
