-- uses: post_line_tracks, message_decode, landable_tracks
SELECT * FROM (
    SELECT dt, sub, post_id, min(track_id) AS track_id FROM post_line_tracks
    WHERE file_path IN (SELECT blob_path FROM message_decode WHERE status = 'valid')
    GROUP BY ALL
)
LEFT JOIN landable_tracks USING (track_id)
