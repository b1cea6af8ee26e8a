-- uses: user_profile
SELECT * FROM user_profile
