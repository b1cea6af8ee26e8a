-- uses: movie_profile
SELECT tag, period, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
    avg(rating) AS mean_rating
FROM (
    SELECT *, unnest([strftime(rated_at, '%Y-%m'), strftime(rated_at, '%Y'), 'all']) AS period
    FROM ratings WHERE isfinite(rating) AND rated_at IS NOT NULL
) JOIN movie_profile USING (movie_id)
GROUP BY tag, period
