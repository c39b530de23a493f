-- Final state of the users reported as active.
SELECT username, count(desc_image) AS image_count
FROM posts GROUP BY username HAVING count(desc_image) >= 25
