-- Dictionary words of each sample row: split at single spaces, strip, drop empty.
WITH counts AS (
    SELECT username, count(desc_image) AS image_count FROM posts GROUP BY username
), sample AS (
    SELECT c.image_count, p.*
    FROM posts p JOIN counts c ON p.username = c.username
    WHERE c.image_count >= 25
      AND p.desc_image IS NOT NULL
      AND length(trim(p.desc_image, ' ')) > 0
), pieces AS (
    SELECT id, unnest(string_split(regexp_replace(lower(regexp_replace(desc_image, '[^a-zA-Z \t\n\x0B\f\r]', '', 'g')), '\A[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+\z', '', 'g'), ' ')) AS piece FROM sample
), words AS (
    SELECT id, regexp_replace(piece, '\A[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+\z', '', 'g') AS word
    FROM pieces
)
SELECT id, word FROM words WHERE word <> ''
