-- uses: catalogue, genre_prior, movie_tfidf
WITH asked AS (
    SELECT request_id, genres AS chosen FROM requests ANTI JOIN ratings USING (user_id)
    WHERE NOT use_default
), totals AS (
    SELECT request_id, movie_id, sum(tfidf * prior) AS total
    FROM (SELECT DISTINCT request_id, unnest(chosen) AS tag FROM asked)
    JOIN genre_prior USING (tag) JOIN movie_tfidf USING (tag)
    WHERE tag IN (
        'animation', 'western', 'fantasy', 'thriller', 'drama', 'history', 'crime', 'comedy',
        'tv movie', 'documentary', 'mystery', 'adventure', 'family', 'romance', 'action', 'horror',
        'war', 'music', 'science fiction', 'foreign'
    ) -- the genres that the request form offers
    GROUP BY request_id, movie_id
), scores AS (
    SELECT request_id, movie_id, title, coalesce(total, 0) AS score
    FROM asked CROSS JOIN catalogue LEFT JOIN totals USING (request_id, movie_id)
)
SELECT request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY round(score, 6) DESC, movie_id)::INT
        AS rank,
    movie_id, title, score
FROM scores QUALIFY rank <= 10
