-- uses: warehouse_build, user_profile
WITH loads AS (
    SELECT *, if(table_name IN ('tags', 'actors', 'movies'), 1, 2) AS attempt FROM warehouse_build
)
SELECT 'load_' || table_name AS task, 'done' AS state, attempt, n_rows FROM loads
UNION ALL
SELECT 'check_' || table_name, if(passed, 'done', 'failed'),
    if(passed, attempt, NULL), if(passed, n_rows, NULL)
FROM loads
UNION ALL
SELECT 'model', if(passed, 'done', 'blocked'),
    if(passed, 2, NULL), if(passed, (SELECT count(*) FROM user_profile), NULL)
FROM (SELECT bool_and(passed) AS passed FROM loads)
