-- uses: rating_matrix, movie_profile
SELECT user_id, tag, avg(rating) AS weight, count(*) AS n_movies
FROM rating_matrix JOIN movie_profile USING (movie_id)
WHERE rating <> 0 GROUP BY user_id, tag
