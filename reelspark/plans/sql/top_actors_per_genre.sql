-- uses: rating_matrix, movie_profile, movie_participants
SELECT tag,
    row_number() OVER (PARTITION BY tag ORDER BY count(DISTINCT user_id) DESC, person)::INT AS rank,
    person AS actor, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
    avg(rating) AS mean_rating
FROM rating_matrix JOIN movie_profile USING (movie_id) JOIN movie_participants USING (movie_id)
WHERE in_cast GROUP BY tag, person
QUALIFY rank <= 10
