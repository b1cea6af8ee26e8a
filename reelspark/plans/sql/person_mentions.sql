-- uses: distinct_posts
SELECT post_id, posted_at, generate_subscripts(names, 1)::INT AS mention_no, unnest(names) AS person
FROM distinct_posts WHERE on_topic
