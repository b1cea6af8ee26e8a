-- uses: split_lines
WITH checked AS (
    SELECT delivery, line_no,
        CASE WHEN line_text = '' THEN 'blank'
            WHEN len(fields) > 4 THEN 'too_many_fields'
            WHEN NOT regexp_matches(line_text, '^\d{1,18},\d{1,18}(,|$)') THEN 'bad_id'
            WHEN NOT regexp_full_match(fields[3], '\d{1,18}(\.\d+)?') THEN 'bad_rating'
            WHEN length(fields[4]) <> 19
                OR try_cast(fields[4] AS TIMESTAMP)::VARCHAR IS DISTINCT FROM fields[4]
                THEN 'bad_time'
            ELSE 'loaded' END AS status,
        if(status = 'loaded', fields, NULL) AS kept
    FROM split_lines WHERE file_kind = 'rating' AND line_no > 1
)
SELECT delivery, line_no, status, kept[1]::BIGINT AS user_id, kept[2]::BIGINT AS movie_id,
    kept[3]::DOUBLE AS rating, kept[4]::TIMESTAMP AS rated_at
FROM checked
