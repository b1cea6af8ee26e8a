-- uses: catalogue
SELECT movie_id, title, catalogue.meta_id, coalesce(n, 0) AS n_candidates,
    CASE WHEN n IS NULL THEN 'none' WHEN n = 1 THEN 'single' ELSE 'ambiguous' END AS outcome,
    movie_links.meta_id AS linked_meta_id, catalogue.meta_id = movie_links.meta_id AS agrees
FROM catalogue
LEFT JOIN (SELECT title, count(DISTINCT meta_id) AS n FROM movie_metadata GROUP BY 1) USING (title)
LEFT JOIN movie_links USING (movie_id)
