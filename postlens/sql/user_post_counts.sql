-- Rows with a non-null caption per username; null is a group of its own.
SELECT username, count(desc_image) AS image_count FROM posts GROUP BY username
