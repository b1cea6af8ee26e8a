-- uses: person_mentions
SELECT person, row_number() OVER (ORDER BY count(*) DESC, person)::INT AS rank, count(*) AS mentions
FROM person_mentions GROUP BY person
QUALIFY rank <= 20 AND NOT regexp_matches(person, 'http|@|#')
