SELECT user_id, movie_id, avg(rating) AS rating, count(*) AS n_ratings
FROM ratings WHERE isfinite(rating) GROUP BY user_id, movie_id
