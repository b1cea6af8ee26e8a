-- uses: serve_requests, stream_trending_feed
WITH defaults AS (
    SELECT request_id, (
        SELECT max(hour_start) FROM stream_trending_feed
        WHERE hour_start + INTERVAL 1 HOUR <= requested_at
    ) AS feed_hour
    FROM requests ANTI JOIN ratings USING (user_id) WHERE use_default IS NOT false
)
SELECT request_id, rank, strategy, NULL::TIMESTAMP AS feed_hour, movie_id
FROM serve_requests WHERE strategy <> 'trending'
UNION ALL
SELECT request_id, rank, 'trending', feed_hour, movie_id
FROM defaults JOIN stream_trending_feed ON feed_hour = hour_start
UNION ALL
SELECT request_id, rank, 'trending', feed_hour, movie_id
FROM defaults, popular_movies WHERE feed_hour IS NULL AND rank <= 10
