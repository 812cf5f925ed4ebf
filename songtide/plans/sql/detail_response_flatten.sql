WITH batches AS (
    SELECT batch_id,
           from_json(try_cast(tracks_json AS JSON) -> 'tracks',
               '[{"id": "VARCHAR", "name": "VARCHAR", "popularity": "BIGINT",
                  "duration_ms": "BIGINT", "album": {"id": "VARCHAR", "name": "VARCHAR"},
                  "artists": [{"id": "VARCHAR", "name": "VARCHAR"}]}]') AS tracks,
           from_json(try_cast(features_json AS JSON) -> 'audio_features',
               '[{"danceability": "DOUBLE", "energy": "DOUBLE", "valence": "DOUBLE",
                  "tempo": "DOUBLE", "loudness": "DOUBLE", "speechiness": "DOUBLE",
                  "instrumentalness": "DOUBLE", "acousticness": "DOUBLE", "liveness": "DOUBLE",
                  "duration_ms": "BIGINT"}]') AS sounds
    FROM detail_responses
), items AS (
    SELECT batch_id, unnest(tracks) AS t, generate_subscripts(tracks, 1) AS item_no, sounds
    FROM batches
)
SELECT batch_id, item_no::INTEGER AS item_no, t.id AS track_id, t.name AS track_name,
       t.popularity AS track_popularity,
       if(t.album.id IS NULL, NULL, t.album.name) AS album_name,
       if(t.album.name IS NULL, NULL, t.album.id) AS album_id,
       if(t.artists[1].id IS NULL, NULL, t.artists[1].name) AS artist_name,
       if(t.artists[1].name IS NULL, NULL, t.artists[1].id) AS artist_id,
       coalesce([guest.name FOR guest IN t.artists[2:] IF guest.name IS NOT NULL], [])
           AS supporting_artists,
       sound.* EXCLUDE (duration_ms), coalesce(sound.duration_ms, t.duration_ms) AS duration_ms
FROM (SELECT *, sounds[item_no] AS sound FROM items)
WHERE t IS NOT NULL
