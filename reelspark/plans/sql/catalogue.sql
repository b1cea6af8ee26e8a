-- Every movie with its title without the year, and the first metadata row of that title.
WITH titles AS (
    SELECT movie_id, min(regexp_replace(title, '(?s) \([0-9]{4}\).*', '')) AS title
    FROM movies GROUP BY movie_id
), firsts AS (
    SELECT * FROM movie_metadata
    QUALIFY row_number() OVER (
        PARTITION BY title ORDER BY meta_id, genres, cast_names, director, num_votes, average_vote
    ) = 1
)
SELECT * FROM titles LEFT JOIN firsts USING (title)
