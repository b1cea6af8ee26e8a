-- uses: user_profile, rating_delivery_load
WITH delivered AS (FROM rating_delivery_load WHERE status = 'loaded'),
pairs AS (
    SELECT user_id, movie_id, avg(rating) AS rating
    FROM (FROM ratings UNION ALL BY NAME FROM delivered)
    WHERE isfinite(rating) GROUP BY user_id, movie_id
), rebuilt AS (
    SELECT user_id, tag, avg(rating) AS new_weight
    FROM pairs JOIN movie_profile USING (movie_id) WHERE rating <> 0 GROUP BY user_id, tag
)
SELECT user_id, tag, weight AS old_weight, new_weight
FROM user_profile FULL JOIN rebuilt USING (user_id, tag)
WHERE user_id IN (SELECT user_id FROM delivered)
