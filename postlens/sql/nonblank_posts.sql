-- Posts whose caption is not null and not only U+0020 spaces.
SELECT * FROM posts WHERE desc_image IS NOT NULL AND length(trim(desc_image, ' ')) > 0
