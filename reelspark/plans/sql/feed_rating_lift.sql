-- uses: stream_trending_feed
SELECT hour_start, feed.movie_id, source,
    count(DISTINCT user_id) FILTER (rated_at < hour_start + INTERVAL 1 HOUR) AS users_before,
    count(DISTINCT user_id) FILTER (rated_at >= hour_start + INTERVAL 1 HOUR) AS users_after
FROM stream_trending_feed AS feed LEFT JOIN ratings ON ratings.movie_id = feed.movie_id
    AND rated_at >= hour_start - INTERVAL 23 HOUR AND rated_at < hour_start + INTERVAL 25 HOUR
GROUP BY hour_start, feed.movie_id, source
