-- Raw tokens of each sample caption: lower-case, split at each ASCII white space.
WITH counts AS (
    SELECT username, count(desc_image) AS image_count FROM posts GROUP BY username
), sample AS (
    SELECT c.image_count, p.*
    FROM posts p JOIN counts c ON p.username = c.username
    WHERE c.image_count >= 25
      AND p.desc_image IS NOT NULL
      AND length(trim(p.desc_image, ' ')) > 0
)
SELECT id, CASE WHEN lower(desc_image) = '' THEN [''] WHEN regexp_replace(lower(desc_image), '[ \t\n\x0B\f\r]+\z', '') = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(regexp_replace(lower(desc_image), '[ \t\n\x0B\f\r]+\z', ''), '[ \t\n\x0B\f\r]') END AS tokens FROM sample
