-- The files of both landings; dt is null for a file outside the folder layout.
SELECT landing, file_path, timezone('UTC', written_at) AS written_at, file_text,
       try_cast(folder.dt AS DATE) AS dt, folder.sub AS sub
FROM (
    SELECT *, regexp_extract(
               file_path, '/dt=(\d{4}-\d{2}-\d{2})/sub=([^/]+)/[^/]+$', ['dt', 'sub']) AS folder
    FROM (SELECT 'posts' AS landing, * FROM post_files
          UNION ALL
          SELECT 'tracks', * FROM track_files)
)
