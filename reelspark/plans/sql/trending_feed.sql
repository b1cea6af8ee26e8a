-- uses: movies_with_trending_people, popular_movies
SELECT row_number() OVER (
        ORDER BY source = 'popular', if(isnan(average_vote), NULL, average_vote) DESC, movie_id
    )::INT AS rank, *
FROM (
    SELECT movie_id, title, average_vote, 'trending' AS source FROM movies_with_trending_people
    UNION ALL
    SELECT movie_id, title, average_vote, 'popular'
    FROM popular_movies ANTI JOIN movies_with_trending_people USING (movie_id)
)
QUALIFY rank <= 10
