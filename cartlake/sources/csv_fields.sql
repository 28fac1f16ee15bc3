-- Each non-empty line of the export as a list of unquoted fields.
SELECT file_name, line_id,
    [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
     FOR f IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields
FROM csv_lines
WHERE line_text <> ''
