-- Each post once, as first collected, with whether it is on topic and the names in it.
SELECT post_id, posted_at, post_text, min(collected_at) AS collected_at,
    date_trunc('hour', posted_at) AS hour_start,
    regexp_matches(
        translate(post_text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '(^|[^\pL\p{Nd}_])(movie|hollywood|actor|actress|film|producer)($|[^\pL\p{Nd}_])'
    ) AS on_topic,
    regexp_replace(post_text, '[\n\t]+', ' ', 'g') AS clean_text,
    regexp_extract_all(clean_text, '[@#]?\p{Lu}\p{Ll}+( \p{Lu}\p{Ll}+)+') AS names
FROM posts GROUP BY post_id, posted_at, post_text
