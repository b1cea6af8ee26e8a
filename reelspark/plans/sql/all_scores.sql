-- The whole user by movie score matrix.
-- uses: user_dim, user_profile, movie_tfidf
SELECT user_id, movie_id, coalesce(total, 0) AS score, total IS NOT NULL AS has_overlap
FROM user_dim CROSS JOIN (SELECT DISTINCT movie_id FROM movies)
LEFT JOIN (
    SELECT user_id, movie_id, sum(weight * tfidf) AS total
    FROM user_profile JOIN movie_tfidf USING (tag) GROUP BY user_id, movie_id
) USING (user_id, movie_id)
