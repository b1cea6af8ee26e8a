-- uses: movie_participants, trending_people
SELECT movie_id, title, average_vote, count(*)::INT AS n_people
FROM catalogue JOIN movie_participants USING (movie_id) JOIN trending_people USING (person)
GROUP BY movie_id, title, average_vote
