-- uses: all_scores
SELECT 'movie_profile' AS table_name, count(*) AS n_cells, count(*)::DOUBLE AS total
FROM movie_profile
UNION ALL SELECT 'user_profile', count(*), coalesce(fsum(weight), 0) FROM user_profile
UNION ALL SELECT 'movie_tfidf', count(*), coalesce(fsum(tfidf), 0) FROM movie_tfidf
UNION ALL SELECT 'scores', count(*), coalesce(fsum(score), 0) FROM all_scores
