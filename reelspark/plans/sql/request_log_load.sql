-- uses: split_lines
SELECT delivery, line_no, try_cast(fields[1] AS BIGINT) AS request_id,
    try_cast(regexp_extract(fields[2], '^(-?\d{1,18})(\.\d+)?$', 1) AS BIGINT) AS user_id,
    CASE fields[3] WHEN 'Yes' THEN true WHEN 'No' THEN false END AS use_default,
    fields[4] AS genres
FROM split_lines
WHERE file_kind = 'request' AND line_no > 1 AND len(fields) <= 4
    AND regexp_full_match(fields[1], '\d{1,18}')
