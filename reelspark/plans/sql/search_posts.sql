-- uses: distinct_posts
SELECT post_id, posted_at, clean_text FROM distinct_posts WHERE on_topic
