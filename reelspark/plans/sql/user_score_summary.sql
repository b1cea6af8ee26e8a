-- uses: all_scores
SELECT user_id, count(*) FILTER (has_overlap) AS n_overlap,
    avg(score) AS mean_score, max(score) AS max_score
FROM user_dim LEFT JOIN all_scores USING (user_id) GROUP BY user_id
