-- uses: movie_participants, rating_matrix
WITH roles AS (
    SELECT movie_id, person,
        ln((SELECT count(*) FROM catalogue) / count(*) OVER (PARTITION BY person)) AS idf
    FROM movie_participants WHERE in_cast
), tastes AS (
    SELECT user_id, person, avg(rating) AS weight
    FROM rating_matrix SEMI JOIN requests USING (user_id) JOIN roles USING (movie_id)
    WHERE rating <> 0 GROUP BY user_id, person
), scores AS (
    SELECT user_id, movie_id, sum(idf * weight) AS score
    FROM tastes JOIN roles USING (person) GROUP BY user_id, movie_id
)
SELECT user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY round(score, 6) DESC, movie_id)::INT AS rank,
    movie_id, score
FROM scores ANTI JOIN ratings USING (user_id, movie_id)
QUALIFY rank <= 10
