-- uses: post_line_tracks, landable_tracks
SELECT * FROM (
    SELECT dt, sub, post_id, min(track_id) AS track_id FROM post_line_tracks
    ANTI JOIN (FROM landed_files WHERE landing = 'tracks') USING (dt, sub)
    GROUP BY ALL
)
LEFT JOIN landable_tracks USING (track_id)
