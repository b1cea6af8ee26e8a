-- uses: distinct_posts
SELECT hour_start, person,
    count(*) FILTER (NOT is_late) AS mentions, count(*) FILTER (is_late) AS late_mentions
FROM (
    SELECT hour_start, unnest(names) AS person,
        collected_at > hour_start + INTERVAL 70 MINUTE AS is_late
    FROM distinct_posts WHERE on_topic
)
GROUP BY hour_start, person
