-- Dictionary words with at least 0.1% of all occurrences, with exact counts.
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
), counted AS (
    SELECT word, count(*) AS count FROM words WHERE word <> '' GROUP BY word
)
SELECT word, count FROM counted
WHERE count >= 0.001 * (SELECT sum(count) FROM counted)
