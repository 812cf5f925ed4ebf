-- uses: post_line_tracks, track_landing_read, message_decode
SELECT DISTINCT dt, sub, file_path AS blob_path,
       to_base64(encode(json_object('reddit_blob', file_path, 'subreddit', sub))) AS payload
FROM post_line_tracks ANTI JOIN track_landing_read USING (dt, sub, post_id)
WHERE NOT EXISTS (FROM message_decode m WHERE status = 'valid' AND m.blob_path = file_path)
