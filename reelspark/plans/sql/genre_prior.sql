-- uses: user_profile
SELECT tag, count(*) AS n_users, avg(weight) AS prior FROM user_profile GROUP BY tag
