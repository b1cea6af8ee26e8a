-- uses: catalogue, rating_matrix
SELECT movie_id, title, average_vote,
    count(user_id) AS n_users, avg(rating) AS mean_rating, median(rating) AS median_rating
FROM catalogue LEFT JOIN rating_matrix USING (movie_id) GROUP BY movie_id, title, average_vote
