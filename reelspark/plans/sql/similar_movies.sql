-- uses: movie_tfidf
WITH units AS (
    SELECT movie_id, tag, tfidf / sqrt(sum(tfidf * tfidf) OVER (PARTITION BY movie_id)) AS part
    FROM movie_tfidf WHERE tfidf > 0
), cosines AS (
    SELECT a.movie_id, b.movie_id AS other_movie_id, sum(a.part * b.part) AS similarity
    FROM units AS a JOIN units AS b ON a.tag = b.tag AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id
)
SELECT movie_id, row_number() OVER (
        PARTITION BY movie_id ORDER BY round(similarity, 6) DESC, other_movie_id
    )::INT AS rank, other_movie_id, similarity
FROM cosines QUALIFY rank <= 10
