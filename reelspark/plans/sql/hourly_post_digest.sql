-- uses: distinct_posts
SELECT hour_start, count(*) AS n_matching, least(count(*), 10)::INT AS n_taken,
    array_to_string(
        list(clean_text ORDER BY posted_at DESC, post_id DESC, clean_text)[:10], '|'
    ) AS digest
FROM distinct_posts WHERE on_topic GROUP BY hour_start
