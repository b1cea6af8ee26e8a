-- uses: held_out_pairs, movie_tfidf, rating_matrix
WITH training AS (FROM ratings ANTI JOIN held_out_pairs USING (user_id, movie_id)),
tastes AS (
    SELECT user_id, tag, avg(rating) AS weight
    FROM rating_matrix ANTI JOIN held_out_pairs USING (user_id, movie_id)
    JOIN movie_profile USING (movie_id) WHERE rating <> 0 GROUP BY user_id, tag
), scores AS (
    SELECT user_id, movie_id, round(sum(weight * tfidf), 6) AS score
    FROM tastes JOIN movie_tfidf USING (tag) GROUP BY user_id, movie_id
), raters AS (SELECT movie_id, count(DISTINCT user_id) AS n FROM training GROUP BY movie_id),
ranks AS (
    SELECT user_id, movie_id,
        row_number() OVER (PARTITION BY user_id ORDER BY coalesce(score, 0) DESC, movie_id)
            AS by_score,
        row_number() OVER (PARTITION BY user_id ORDER BY coalesce(n, 0) DESC, movie_id) AS by_raters
    FROM (SELECT user_id FROM held_out_pairs) CROSS JOIN (SELECT DISTINCT movie_id FROM movies)
    ANTI JOIN training USING (user_id, movie_id)
    LEFT JOIN scores USING (user_id, movie_id) LEFT JOIN raters USING (movie_id)
), outcomes AS (
    SELECT user_id, unnest(['content', 'most_rated']) AS method,
        unnest([by_score, by_raters]) AS rank
    FROM held_out_pairs LEFT JOIN ranks USING (user_id, movie_id)
)
SELECT method, count(user_id) AS n_users, count(*) FILTER (rank <= 10) AS n_hits,
    n_hits / nullif(n_users, 0) AS hit_rate,
    sum(if(rank <= 10, 1 / rank, 0)) / nullif(n_users, 0) AS mrr
FROM (VALUES ('content'), ('most_rated')) AS methods (method) LEFT JOIN outcomes USING (method)
GROUP BY method
