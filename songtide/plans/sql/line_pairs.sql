-- Every post line with each of its track lines, in the master's columns.
-- uses: post_landing_read, track_landing_read
SELECT post_id, sub AS subreddit, title, score, upvote_ratio, track AS parsed_track,
       artist AS parsed_artist, coalesce(artist, track) IS NOT NULL AS is_parsed,
       track_id IS NOT NULL AS is_found, track_id, track_name,
       try_cast(round(track_popularity) AS BIGINT) AS track_popularity,
       album_id, album_name, artist_id, artist_name,
       coalesce(string_split(supporting_artists, ', '), []) AS supporting_artists,
       danceability, energy, valence, tempo, loudness, speechiness, instrumentalness,
       acousticness, liveness,
       try_cast(round(duration_ms / 1000) AS BIGINT) AS track_duration_seconds,
       dt AS _meta_dt, false AS _meta_is_current, false AS _meta_is_original
FROM post_landing_read
LEFT JOIN track_landing_read USING (dt, sub, post_id)
