-- uses: user_profile, movie_tfidf
SELECT user_id, movie_id, rating, coalesce(sum(weight * tfidf), 0) AS score
FROM rating_matrix SEMI JOIN movies USING (movie_id)
LEFT JOIN movie_tfidf USING (movie_id) LEFT JOIN user_profile USING (user_id, tag)
GROUP BY user_id, movie_id, rating
