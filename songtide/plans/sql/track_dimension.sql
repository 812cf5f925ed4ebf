SELECT t.id AS track_id, t.name AS track_name, popularity AS track_popularity,
       if(album.id IS NULL, NULL, album.name) AS album_name,
       if(album.name IS NULL, NULL, album.id) AS album_id,
       if(artists[1].id IS NULL, NULL, artists[1].name) AS artist_name,
       if(artists[1].name IS NULL, NULL, artists[1].id) AS artist_id,
       coalesce([guest.name FOR guest IN artists[2:] IF guest.name IS NOT NULL], [])
           AS supporting_artists,
       if(isnan(danceability), NULL, danceability) AS danceability,
       if(isnan(energy), NULL, energy) AS energy,
       if(isnan(valence), NULL, valence) AS valence,
       if(isnan(tempo), NULL, tempo) AS tempo,
       if(isnan(loudness), NULL, loudness) AS loudness,
       if(isnan(speechiness), NULL, speechiness) AS speechiness,
       if(isnan(instrumentalness), NULL, instrumentalness) AS instrumentalness,
       if(isnan(acousticness), NULL, acousticness) AS acousticness,
       if(isnan(liveness), NULL, liveness) AS liveness,
       coalesce(f.duration_ms, t.duration_ms) AS duration_ms
FROM catalog_tracks t LEFT JOIN audio_features f ON f.id = t.id
