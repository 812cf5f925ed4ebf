-- One row per master row and finite audio feature.
SELECT subreddit, post_id, track_id, feature, value
FROM post_master
UNPIVOT (value FOR feature IN (danceability, energy, valence, tempo, loudness, speechiness,
                               instrumentalness, acousticness, liveness))
WHERE isfinite(value)
