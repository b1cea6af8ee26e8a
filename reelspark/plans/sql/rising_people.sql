-- uses: stream_hourly_mentions
SELECT now.hour_start, now.person, now.mentions,
    coalesce(sum(past.mentions), 0)::BIGINT AS previous_mentions
FROM stream_hourly_mentions AS now LEFT JOIN stream_hourly_mentions AS past
    ON past.person = now.person
    AND past.hour_start >= now.hour_start - INTERVAL 24 HOUR AND past.hour_start < now.hour_start
WHERE now.mentions >= 3 AND NOT regexp_matches(now.person, 'http|@|#')
GROUP BY now.hour_start, now.person, now.mentions HAVING 8 * now.mentions >= previous_mentions
