-- uses: split_lines
SELECT delivery, file_kind, line_no, n::INT AS field_no, column_name, fields[n] AS field_value
FROM split_lines, unnest(header) WITH ORDINALITY AS names (column_name, n)
WHERE is_body AND line_text <> '' AND len(fields) <= len(header)
