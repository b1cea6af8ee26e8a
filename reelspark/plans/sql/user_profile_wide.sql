-- uses: user_dim, user_profile
SELECT user_id,
    max(weight) FILTER (tag = 'animation') AS w_animation,
    max(weight) FILTER (tag = 'western') AS w_western,
    max(weight) FILTER (tag = 'fantasy') AS w_fantasy,
    max(weight) FILTER (tag = 'thriller') AS w_thriller,
    max(weight) FILTER (tag = 'drama') AS w_drama,
    max(weight) FILTER (tag = 'history') AS w_history,
    max(weight) FILTER (tag = 'crime') AS w_crime,
    max(weight) FILTER (tag = 'comedy') AS w_comedy,
    max(weight) FILTER (tag = 'tv movie') AS w_tv_movie,
    max(weight) FILTER (tag = 'documentary') AS w_documentary,
    max(weight) FILTER (tag = 'mystery') AS w_mystery,
    max(weight) FILTER (tag = 'adventure') AS w_adventure,
    max(weight) FILTER (tag = 'family') AS w_family,
    max(weight) FILTER (tag = 'romance') AS w_romance,
    max(weight) FILTER (tag = 'action') AS w_action,
    max(weight) FILTER (tag = 'horror') AS w_horror,
    max(weight) FILTER (tag = 'war') AS w_war,
    max(weight) FILTER (tag = 'music') AS w_music,
    max(weight) FILTER (tag = 'science fiction') AS w_science_fiction,
    max(weight) FILTER (tag = 'foreign') AS w_foreign
FROM user_dim LEFT JOIN user_profile USING (user_id) GROUP BY user_id
