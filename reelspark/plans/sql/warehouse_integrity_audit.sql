-- uses: catalogue, movie_profile
SELECT 'rating_unknown_movie' AS check_name, count(*) AS n_checked,
    count(*) FILTER (movie_id NOT IN (SELECT movie_id FROM movies)) AS n_failed
FROM ratings
UNION ALL
SELECT 'rating_missing', count(*), count(*) FILTER (rating IS NULL OR isnan(rating)) FROM ratings
UNION ALL
SELECT 'rating_off_scale', count(*),
    count(*) FILTER (NOT isnan(rating) AND rating * 2 NOT IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10))
FROM ratings
UNION ALL
SELECT 'rating_no_time', count(*), count(*) - count(rated_at) FROM ratings
UNION ALL
SELECT 'rating_repeated_pair', count(*), count(*) - count(DISTINCT (user_id, movie_id)) FROM ratings
UNION ALL
SELECT 'movie_repeated_id', count(*), count(*) - count(DISTINCT movie_id) FROM movies
UNION ALL
SELECT 'movie_no_metadata', count(*), count(*) - count(meta_id) FROM catalogue
UNION ALL
SELECT 'movie_no_genre', count(*), count(*) - (SELECT count(DISTINCT movie_id) FROM movie_profile)
FROM catalogue
