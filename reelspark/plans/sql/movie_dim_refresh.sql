-- uses: catalogue, metadata_upsert
SELECT movie_id,
    CASE WHEN was.meta_id IS NULL THEN 'linked' WHEN now.meta_id IS NULL THEN 'unlinked'
        WHEN was.meta_id <> now.meta_id THEN 'relinked' ELSE 'updated' END AS change,
    was.meta_id AS old_meta_id, now.meta_id AS new_meta_id
FROM catalogue AS was
LEFT JOIN (
    FROM metadata_upsert QUALIFY meta_id = min(meta_id) OVER (PARTITION BY title)
) AS now USING (title)
WHERE (was.meta_id, was.genres, was.cast_names, was.director, was.num_votes, was.average_vote)
    IS DISTINCT FROM
    (now.meta_id, now.genres, now.cast_names, now.director, now.num_votes, now.average_vote)
