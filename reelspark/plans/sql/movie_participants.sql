-- uses: catalogue, cast_entries
SELECT movie_id, person, bool_or(acts) AS in_cast, bool_or(NOT acts) AS is_director
FROM (
    SELECT movie_id, actor AS person, true AS acts
    FROM catalogue JOIN cast_entries USING (cast_names)
    UNION ALL SELECT movie_id, unnest(string_split(director, ', ')), false FROM catalogue
)
WHERE person <> '' GROUP BY movie_id, person
