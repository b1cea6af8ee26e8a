-- uses: movie_profile
WITH kept AS (SELECT DISTINCT movie_id FROM movies ORDER BY movie_id LIMIT 1000)
SELECT movie_id, tag, ln((SELECT count(*) FROM kept) / count(*) OVER (PARTITION BY tag)) AS tfidf
FROM movie_profile JOIN kept USING (movie_id)
