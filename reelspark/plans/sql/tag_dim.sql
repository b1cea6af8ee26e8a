SELECT tag_id, tag FROM tag_names
UNION ALL (SELECT 1129, 'tv movie' EXCEPT SELECT tag_id, tag FROM tag_names)
