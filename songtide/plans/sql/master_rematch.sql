-- uses: catalog_songs, track_dimension
SELECT post_id, subreddit, title, score, upvote_ratio, parsed_track, parsed_artist, is_parsed,
       true AS is_found, d.track_id, d.track_name, d.track_popularity, d.album_id, d.album_name,
       d.artist_id, d.artist_name, d.supporting_artists, d.danceability, d.energy, d.valence,
       d.tempo, d.loudness, d.speechiness, d.instrumentalness, d.acousticness, d.liveness,
       round(d.duration_ms / 1000)::BIGINT AS track_duration_seconds,
       _meta_dt, _meta_is_current, _meta_is_original
FROM post_master m
JOIN catalog_songs s
  ON s.artist_key = lower(trim(regexp_replace(parsed_artist, '[ \t-\r]+', ' ', 'g'), ' '))
 AND s.track_key = lower(trim(regexp_replace(parsed_track, '[ \t-\r]+', ' ', 'g'), ' '))
JOIN track_dimension d ON d.track_id = s.track_id
WHERE NOT m.is_found
