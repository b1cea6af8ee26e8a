-- uses: stream_hourly_mentions, movie_participants, popular_movies
WITH hours AS (
    SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM distinct_posts
), people AS (
    FROM stream_hourly_mentions
    QUALIFY row_number() OVER (PARTITION BY hour_start ORDER BY mentions DESC, person) <= 20
        AND NOT regexp_matches(person, 'http|@|#')
), matches AS (
    SELECT DISTINCT hour_start, movie_id FROM people JOIN movie_participants USING (person)
), entries AS (
    SELECT hour_start, movie_id, 'trending' AS source FROM matches
    UNION ALL
    SELECT hour_start, movie_id, 'popular'
    FROM hours CROSS JOIN popular_movies ANTI JOIN matches USING (hour_start, movie_id)
)
SELECT hour_start, row_number() OVER (
        PARTITION BY hour_start
        ORDER BY source = 'popular', if(isnan(average_vote), NULL, average_vote) DESC, movie_id
    )::INT AS rank, movie_id, title, average_vote, source
FROM entries JOIN catalogue USING (movie_id)
QUALIFY rank <= 10
