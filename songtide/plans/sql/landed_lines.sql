-- The non-empty lines below each header, split into fields f.
-- uses: landed_files
SELECT landing, file_path, dt, sub, line_no, line_text,
       list_transform(string_split(line_text, chr(9)), lambda field: nullif(field, '')) AS f
FROM (
    SELECT landing, file_path, dt, sub,
           unnest(lines) AS line_text, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT *, regexp_split_to_array(file_text, '\r\n|\r|\n') AS lines FROM landed_files)
    WHERE dt IS NOT NULL
)
WHERE line_no > 1 AND line_text <> ''
