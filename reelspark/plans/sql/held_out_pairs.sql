-- The latest rated movie of every user who has rated at least five.
SELECT user_id, movie_id, avg(rating) AS rating
FROM ratings WHERE isfinite(rating) GROUP BY user_id, movie_id
QUALIFY count(*) OVER (PARTITION BY user_id) >= 5
    AND row_number() OVER (PARTITION BY user_id ORDER BY max(rated_at) DESC, movie_id DESC) = 1
