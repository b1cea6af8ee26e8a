-- Every delivered line with its file's header, split both with quoting off and with quoting on.
SELECT *,
    line_no > min(line_no) OVER same_file AS is_body,
    string_split(arg_min(line_text, line_no) OVER same_file, ',') AS header,
    [nullif(part, '') FOR part IN string_split(line_text, ',')] AS fields,
    CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
        nullif(if(part LIKE '"%', replace(part[2:-2], '""', '"'), part), '')
        FOR part IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] END AS quoted
FROM source_lines
WINDOW same_file AS (PARTITION BY delivery, file_kind)
