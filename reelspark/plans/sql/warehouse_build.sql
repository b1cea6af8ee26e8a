-- uses: user_dim, time_dim, tag_dim, actor_dim
SELECT *, n_rows > 0 AS passed FROM (
    SELECT 'users' AS table_name, count(*) AS n_rows, 1 AS n_columns FROM user_dim
    UNION ALL SELECT 'time', count(*), 4 FROM time_dim
    UNION ALL SELECT 'tags', count(*), 2 FROM tag_dim
    UNION ALL SELECT 'actors', count(*), 2 FROM actor_dim
    UNION ALL SELECT 'movies', count(DISTINCT movie_id), 8 FROM movies
    UNION ALL SELECT 'rating', count(*), 4 FROM ratings
)
