-- The catalog track that each good post line finds.
-- uses: judged_lines, catalog_songs
SELECT file_path, dt, sub, f[1] AS post_id, track_id
FROM judged_lines
LEFT JOIN catalog_songs
  ON artist_key = lower(trim(regexp_replace(f[6], '[ \t-\r]+', ' ', 'g'), ' '))
 AND track_key = lower(trim(regexp_replace(f[7], '[ \t-\r]+', ' ', 'g'), ' '))
WHERE landing = 'posts' AND reason IS NULL
