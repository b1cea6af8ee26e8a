-- uses: person_mentions
SELECT date_trunc('hour', posted_at) AS hour_start, person, count(*) AS mentions
FROM person_mentions GROUP BY hour_start, person
