-- uses: genre_idf
SELECT movie_id, tag, idf AS tfidf FROM movie_profile JOIN genre_idf USING (tag)
