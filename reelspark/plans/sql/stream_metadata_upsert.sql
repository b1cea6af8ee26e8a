SELECT * FROM (FROM movie_metadata UNION ALL BY NAME FROM metadata_updates)
QUALIFY row_number() OVER (
    PARTITION BY meta_id
    ORDER BY put_at DESC, update_id DESC,
        title, genres, cast_names, director, num_votes, average_vote
) = 1
