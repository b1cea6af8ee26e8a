-- uses: catalogue
SELECT title, count(*) OVER (PARTITION BY title) AS n_movies, movie_id, meta_id,
    concat('https://movies.example/movie/', meta_id) AS movie_url
FROM catalogue WHERE title IS NOT NULL
QUALIFY movie_id = min(movie_id) OVER (PARTITION BY title)
