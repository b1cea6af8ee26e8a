-- uses: rating_delivery_load
WITH candidates AS (
    SELECT user_id, movie_id, if(isnan(rating), NULL, rating) AS rating, rated_at, origin
    FROM (
        SELECT *, 'stored' AS origin FROM ratings
        UNION ALL BY NAME
        SELECT *, 'delivered' AS origin FROM rating_delivery_load WHERE status = 'loaded'
    )
)
SELECT * FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY rated_at DESC, origin = 'stored', rating DESC
) = 1
