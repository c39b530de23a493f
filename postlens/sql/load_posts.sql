-- Every posts row, unchanged.
SELECT * FROM posts
