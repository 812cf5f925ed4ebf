-- uses: landed_files
SELECT landing, file_path,
       floor((epoch(TIMESTAMP '2024-04-14 12:00:00') - epoch(written_at)) / 86400)::BIGINT
           AS age_days,
       strlen(file_text) AS size_bytes, age_days >= 730 AS deleted
FROM landed_files
