SELECT request_id, user_id,
    CASE WHEN user_id IN (SELECT user_id FROM ratings) THEN 'known'
        WHEN NOT use_default THEN 'genres' ELSE 'trending' END AS strategy
FROM requests
