-- uses: recommend_known_users
WITH favourites AS (
    SELECT user_id, tag,
        first(movie_id ORDER BY round(rating, 6) DESC, movie_id) AS because_movie_id
    FROM rating_matrix JOIN movie_profile USING (movie_id) WHERE rating <> 0 GROUP BY user_id, tag
)
SELECT request_id, rank, tag, movie_id, tfidf * weight AS contribution, because_movie_id
FROM recommend_known_users JOIN movie_tfidf USING (movie_id)
JOIN user_profile USING (user_id, tag) JOIN favourites USING (user_id, tag)
