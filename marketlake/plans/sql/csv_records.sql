-- Every non-empty line of the exports, headers included, with its unquoted fields in a list. Empty fields are null.
SELECT entity, file_name, line_no,
    [
        nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^,]*)', 1)
    ] AS fields
FROM (SELECT *, regexp_replace(line_text, '\r\z', '') AS record FROM csv_lines)
WHERE record <> ''
