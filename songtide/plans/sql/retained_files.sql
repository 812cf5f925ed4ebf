-- How many files of each folder expire, and how many stay.
-- uses: landed_files
WITH files AS (
    SELECT *, written_at + INTERVAL 730 DAY <= TIMESTAMP '2024-04-14 12:00:00' AS deleted
    FROM landed_files WHERE dt IS NOT NULL
)
SELECT dt, sub, count(*) FILTER (deleted) AS files_deleted,
       count(*) FILTER (NOT deleted) AS files_kept
FROM files GROUP BY ALL
