-- uses: all_scores, movies_with_trending_people
SELECT user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY round(score, 6) DESC, movie_id)::INT AS rank,
    movie_id, score
FROM all_scores SEMI JOIN movies_with_trending_people USING (movie_id)
ANTI JOIN ratings USING (user_id, movie_id)
QUALIFY rank <= 10
