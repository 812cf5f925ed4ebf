-- uses: config_fanout_job, placed_posts, title_tracks
WITH refreshed AS (
    SELECT * FROM config_fanout_job
    WHERE dt = DATE '2024-04-14' AND post_count >= 0 AND uri IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY uri ORDER BY config_id DESC, entry_no DESC) = 1
)
SELECT uri, row_number() OVER (PARTITION BY uri ORDER BY min(place)) AS slot, track_id
FROM refreshed JOIN placed_posts USING (dt, sub) JOIN title_tracks USING (title)
WHERE place <= post_count AND track_id IS NOT NULL
GROUP BY uri, track_id
UNION ALL
SELECT uri, slot, track_id FROM playlist_tracks ANTI JOIN refreshed USING (uri)
