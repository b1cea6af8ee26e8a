-- The stripped, non-empty entries of every distinct cast list.
SELECT cast_names, position,
    regexp_replace(entry, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS actor
FROM (SELECT DISTINCT cast_names FROM movie_metadata),
    unnest(string_split(cast_names, ', ')) WITH ORDINALITY AS entries (entry, position)
WHERE actor <> ''
