-- uses: catalogue, genre_entries, tag_dim
SELECT DISTINCT movie_id, genre AS tag
FROM catalogue JOIN genre_entries USING (genres)
WHERE genre IN (SELECT tag FROM tag_dim)
