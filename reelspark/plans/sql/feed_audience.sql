-- uses: all_scores, trending_feed
SELECT movie_id,
    row_number() OVER (PARTITION BY movie_id ORDER BY round(score, 6) DESC, user_id)::INT AS rank,
    user_id, score
FROM all_scores ANTI JOIN ratings USING (user_id, movie_id)
WHERE movie_id IN (SELECT movie_id FROM trending_feed)
QUALIFY rank <= 100
