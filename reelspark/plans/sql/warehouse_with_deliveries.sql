-- uses: delivery_quality_gate, rating_delivery_load, csv_read_quoted
WITH released AS (SELECT DISTINCT delivery FROM delivery_quality_gate WHERE released),
records AS (
    SELECT file_kind, quoted, try_cast(quoted[1] AS BIGINT) AS id
    FROM split_lines JOIN released USING (delivery)
    WHERE line_no > 1 AND regexp_full_match(quoted[1], '\d{1,18}')
), all_ratings AS (
    FROM ratings UNION ALL BY NAME
    FROM rating_delivery_load JOIN released USING (delivery) WHERE status = 'loaded'
), all_tags AS (
    FROM tag_names
    UNION ALL SELECT id, quoted[2] FROM records WHERE file_kind = 'tag' AND len(quoted) <= 2
), all_movies AS (
    SELECT movie_id FROM movies
    UNION SELECT id FROM records WHERE file_kind = 'movie' AND len(quoted) <= 3
), all_actors AS (
    SELECT DISTINCT regexp_replace(entry, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS actor
    FROM (
        FROM movie_metadata UNION ALL BY NAME
        FROM csv_read_quoted JOIN released USING (delivery) WHERE meta_id IS NOT NULL
    ), unnest(string_split(cast_names, ', ')) AS entries (entry)
)
SELECT *, n_rows > 0 AS passed FROM (
    SELECT 'users' AS table_name, count(DISTINCT user_id) AS n_rows, 1 AS n_columns FROM all_ratings
    UNION ALL SELECT 'time', count(DISTINCT rated_at), 4 FROM all_ratings
    UNION ALL SELECT 'tags', count(*), 2
        FROM (FROM all_tags UNION ALL (SELECT 1129, 'tv movie' EXCEPT FROM all_tags))
    UNION ALL SELECT 'actors', count(*), 2 FROM all_actors WHERE actor <> ''
    UNION ALL SELECT 'movies', count(*), 8 FROM all_movies
    UNION ALL SELECT 'rating', count(*), 4 FROM all_ratings
)
