-- uses: genre_entries, tag_dim
SELECT genre, count(*) AS n_entries, count(DISTINCT meta_id) AS n_ids, min(meta_id) AS first_meta_id
FROM movie_metadata JOIN genre_entries USING (genres) ANTI JOIN tag_dim ON genre = tag
GROUP BY genre
