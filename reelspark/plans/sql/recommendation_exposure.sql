-- uses: serve_requests
WITH slots AS (
    SELECT unnest([strategy, 'all']) AS strategy, request_id, movie_id FROM serve_requests
), leaders AS (
    SELECT strategy, movie_id, true AS leads FROM slots GROUP BY strategy, movie_id
    QUALIFY row_number() OVER (PARTITION BY strategy ORDER BY count(*) DESC) <= 10
)
SELECT strategy, count(DISTINCT request_id) AS n_requests, count(*) AS n_slots,
    count(DISTINCT movie_id) AS n_movies, n_movies / (SELECT count(*) FROM catalogue) AS coverage,
    count(leads) / count(*) AS top10_share
FROM slots LEFT JOIN leaders USING (strategy, movie_id) GROUP BY strategy
