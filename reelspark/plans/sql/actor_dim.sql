-- uses: cast_entries
SELECT row_number() OVER (ORDER BY actor) - 1 AS actor_id, actor
FROM (SELECT DISTINCT actor FROM cast_entries)
