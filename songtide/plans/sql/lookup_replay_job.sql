-- uses: search_top_hit, detail_response_flatten
WITH searches AS (
    SELECT *, timezone('UTC', requested_at)::DATE AS dt
    FROM search_responses JOIN search_top_hit USING (request_id)
), hits AS (
    SELECT dt, search_text, first(track_id ORDER BY requested_at DESC, request_id DESC) AS track_id
    FROM searches WHERE outcome = 'found' GROUP BY ALL
), found AS (
    SELECT _meta_dt AS dt, subreddit AS sub, post_id, min(hits.track_id) AS track_id
    FROM post_master
    LEFT JOIN hits ON hits.dt = _meta_dt
                  AND search_text = 'track:' || parsed_track || '%20artist:' || parsed_artist
    WHERE post_id <> '' AND subreddit <> '' AND _meta_dt IN (SELECT dt FROM searches)
    GROUP BY _meta_dt, subreddit, post_id
), detailed AS (
    SELECT found.*, d.* EXCLUDE (track_id, supporting_artists),
           array_to_string(d.supporting_artists, ', ') AS supporting_artists
    FROM found
    LEFT JOIN (FROM detail_response_flatten JOIN detail_responses USING (batch_id)) d
      ON d.track_id = found.track_id AND timezone('UTC', requested_at)::DATE <= dt
    QUALIFY row_number() OVER (
        PARTITION BY dt, sub, post_id
        ORDER BY coalesce(danceability, energy, valence, tempo, loudness, speechiness,
                          instrumentalness, acousticness, liveness) IS NULL,
                 requested_at DESC, batch_id DESC, item_no DESC) = 1
)
SELECT dt, sub,
       nullif(regexp_replace(COLUMNS('^(post_id|track_id|track_name)$'), '[\t\r\n]', ' ', 'g'), '')
           AS '\1',
       track_popularity::DOUBLE AS track_popularity,
       nullif(regexp_replace(COLUMNS('^(album_.*|.*artist.*)$'), '[\t\r\n]', ' ', 'g'), '') AS '\1',
       danceability, energy, valence, tempo, loudness, speechiness, instrumentalness,
       acousticness, liveness, duration_ms::DOUBLE AS duration_ms
FROM detailed
