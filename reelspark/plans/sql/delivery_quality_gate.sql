-- uses: split_lines
WITH counts AS (
    SELECT delivery, file_kind, coalesce(max(len(header)), 0)::INT AS n_columns,
        count(*) FILTER (is_body) AS n_lines,
        count(*) FILTER (is_body AND line_text <> '' AND len(quoted) <= len(header)) AS n_records
    FROM (
        SELECT DISTINCT delivery, unnest(['rating', 'movie', 'metadata', 'tag']) AS file_kind
        FROM source_lines
    ) LEFT JOIN split_lines USING (delivery, file_kind)
    GROUP BY delivery, file_kind
)
SELECT *, n_records > 0 AS passed, min(n_records) OVER (PARTITION BY delivery) > 0 AS released
FROM counts
