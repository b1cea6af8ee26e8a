SELECT DISTINCT rated_at,
    year(rated_at)::INT AS year, month(rated_at)::INT AS month, day(rated_at)::INT AS day
FROM ratings WHERE rated_at IS NOT NULL
