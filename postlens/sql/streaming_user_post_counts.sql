-- Final state of the running per-user caption counts.
SELECT username, count(desc_image) AS image_count FROM posts GROUP BY username
