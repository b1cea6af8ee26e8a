-- The stripped, non-empty entries of every distinct genre list.
SELECT genres, position,
    regexp_replace(entry, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS genre
FROM (SELECT DISTINCT genres FROM movie_metadata),
    unnest(string_split(genres, ',')) WITH ORDINALITY AS entries (entry, position)
WHERE genre <> ''
