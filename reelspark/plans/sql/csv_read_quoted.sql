-- uses: split_lines
SELECT delivery, line_no,
    try_cast(regexp_extract(quoted[1], '^\d{1,18}$') AS BIGINT) AS meta_id,
    quoted[2] AS title, quoted[3] AS genres, quoted[4] AS cast_names, quoted[5] AS director,
    try_cast(regexp_extract(quoted[6], '^\d{1,18}$') AS BIGINT) AS num_votes,
    try_cast(regexp_extract(quoted[7], '^\d{1,18}(\.\d+)?$') AS DOUBLE) AS average_vote
FROM split_lines
WHERE file_kind = 'metadata' AND line_no > 1 AND line_text <> '' AND len(quoted) <= 7
