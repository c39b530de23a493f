-- Users with at least 25 non-null captions.
SELECT username, count(desc_image) AS image_count
FROM posts GROUP BY username HAVING count(desc_image) >= 25
