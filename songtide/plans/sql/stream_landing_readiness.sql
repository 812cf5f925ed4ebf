-- uses: landed_files
SELECT dt, sub, max(written_at) FILTER (landing = 'posts') AS posts_at,
       max(written_at) FILTER (landing = 'tracks') AS tracks_at,
       (epoch_us(tracks_at) - epoch_us(posts_at)) / 1e6 AS lookup_seconds,
       CASE WHEN posts_at IS NULL THEN 'no_posts' WHEN tracks_at IS NULL THEN 'no_tracks'
            WHEN max(written_at) <= dt + TIME '01:30:00' THEN 'ready' ELSE 'late' END AS status
FROM landed_files
WHERE dt IS NOT NULL
GROUP BY dt, sub
