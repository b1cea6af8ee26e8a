-- uses: recommend_all_users, catalogue
SELECT request_id, rank, user_id, movie_id, title, score
FROM requests JOIN recommend_all_users USING (user_id) JOIN catalogue USING (movie_id)
