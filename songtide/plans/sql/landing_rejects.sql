-- uses: judged_lines
SELECT landing, file_path, line_no, reason, line_text FROM judged_lines WHERE reason IS NOT NULL
UNION ALL
SELECT landing, file_path, 0, 'bad_path', NULL FROM landed_files WHERE dt IS NULL
