-- uses: person_mentions
SELECT window_start, person,
    row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, person)::INT AS rank,
    count(*) AS mentions
FROM (
    SELECT date_trunc('hour', posted_at) - to_hours(back) AS window_start, person
    FROM person_mentions, range(6) AS shifts (back)
)
GROUP BY window_start, person
QUALIFY rank <= 20 AND NOT regexp_matches(person, 'http|@|#')
