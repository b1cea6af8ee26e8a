-- uses: recommend_known_users, recommend_by_genres, trending_feed
SELECT request_id, rank, user_id, 'known' AS strategy, movie_id, title, score
FROM recommend_known_users
UNION ALL
SELECT request_id, rank, user_id, 'genres', movie_id, title, score
FROM recommend_by_genres JOIN requests USING (request_id)
UNION ALL
SELECT request_id, rank, user_id, 'trending', movie_id, title, NULL
FROM requests ANTI JOIN ratings USING (user_id) CROSS JOIN trending_feed
WHERE use_default IS NOT false
