-- uses: catalogue, genre_entries, cast_entries, actor_dim, tag_dim
WITH dictionary AS (
    SELECT tag AS genre, if(tag = 'tv movie', 1129, min(tag_id)) AS tag_id FROM tag_dim GROUP BY tag
), genre_lists AS (
    SELECT genres, string_agg(tag_id, '|' ORDER BY position) AS ids
    FROM genre_entries JOIN dictionary USING (genre) GROUP BY genres
), cast_lists AS (
    SELECT cast_names, string_agg(actor_id, '|' ORDER BY position) AS ids
    FROM cast_entries JOIN actor_dim USING (actor) GROUP BY cast_names
)
SELECT movie_id, title, meta_id,
    CASE WHEN genres IS NOT NULL THEN coalesce(genre_lists.ids, '') END AS genre_ids,
    CASE WHEN cast_names IS NOT NULL THEN coalesce(cast_lists.ids, '') END AS actor_ids,
    replace(director, ', ', '|') AS directors, num_votes, average_vote
FROM catalogue LEFT JOIN genre_lists USING (genres) LEFT JOIN cast_lists USING (cast_names)
