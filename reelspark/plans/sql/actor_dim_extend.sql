-- uses: actor_dim
WITH debuts AS (
    SELECT regexp_replace(entry, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS actor,
        min(put_at) AS first_at
    FROM metadata_updates, unnest(string_split(cast_names, ', ')) AS entries (entry)
    GROUP BY actor
)
SELECT actor_id, actor, false AS is_new FROM actor_dim
UNION ALL
SELECT (SELECT count(*) FROM actor_dim) + row_number() OVER (ORDER BY first_at, actor) - 1,
    actor, true
FROM debuts ANTI JOIN actor_dim USING (actor) WHERE actor <> ''
