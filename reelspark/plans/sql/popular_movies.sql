-- uses: catalogue
SELECT row_number() OVER (
        ORDER BY if(isnan(average_vote), NULL, average_vote) DESC, movie_id
    )::INT AS rank, *
FROM (
    SELECT movie_id, title, num_votes, average_vote FROM catalogue
    ORDER BY num_votes DESC, movie_id LIMIT 1500
)
