-- uses: movie_profile
SELECT tag, count(*) AS n_movies,
    ln((SELECT count(DISTINCT movie_id) FROM movies) / count(*)) AS idf
FROM movie_profile GROUP BY tag
