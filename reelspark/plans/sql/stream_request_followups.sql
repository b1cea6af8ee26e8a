SELECT request_id, requests.user_id,
    count(DISTINCT movie_id) AS n_movies, min(rated_at) AS first_rated_at
FROM requests LEFT JOIN ratings ON ratings.user_id = requests.user_id
    AND rated_at > requested_at AND rated_at <= requested_at + INTERVAL 24 HOUR
GROUP BY request_id, requests.user_id
