-- uses: distinct_posts
SELECT hour_start, count(*) AS n_posts, min(post_id) AS min_post_id, max(post_id) AS max_post_id,
    coalesce(sum(length(post_text)), 0)::BIGINT AS n_chars
FROM distinct_posts GROUP BY hour_start
