WITH raters AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS n
    FROM (SELECT DISTINCT user_id, movie_id FROM ratings SEMI JOIN movies USING (movie_id))
), pairs AS (
    SELECT a.movie_id, b.movie_id AS other_movie_id, count(*) AS n_shared,
        count(*) / sqrt(a.n * b.n) AS similarity
    FROM raters AS a JOIN raters AS b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id, a.n, b.n
)
SELECT movie_id, row_number() OVER (
        PARTITION BY movie_id ORDER BY round(similarity, 6) DESC, other_movie_id
    )::INT AS rank, other_movie_id, n_shared, similarity
FROM pairs WHERE n_shared >= 3 QUALIFY rank <= 10
