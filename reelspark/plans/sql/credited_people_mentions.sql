-- uses: search_posts, movie_participants
WITH occurrences AS MATERIALIZED (
    SELECT * FROM search_posts
    JOIN (SELECT DISTINCT person FROM movie_participants) ON contains(clean_text, person)
)
SELECT person, count(*) AS n_posts, min(posted_at) AS first_at, max(posted_at) AS last_at
FROM occurrences
WHERE len([
    i FOR i IN range(1, length(clean_text) + 1)
    IF substr(clean_text, i, length(person)) = person AND NOT regexp_matches(
        substr(' ' || clean_text, i, 1) || substr(clean_text, i + length(person), 1), '[\pL\p{Nd}_]'
    )
]) > 0
GROUP BY person
