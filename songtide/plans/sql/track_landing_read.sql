-- uses: judged_lines
SELECT dt, sub, f[1] AS post_id, nullif(f[2], 'None') AS track_id, f[3] AS track_name,
       n[4] AS track_popularity, f[5] AS album_name, f[6] AS album_id, f[7] AS artist_name,
       f[8] AS artist_id, f[9] AS supporting_artists, n[10] AS danceability, n[11] AS energy,
       n[12] AS valence, n[13] AS tempo, n[14] AS loudness, n[15] AS speechiness,
       n[16] AS instrumentalness, n[17] AS acousticness, n[18] AS liveness, n[19] AS duration_ms
FROM (
    SELECT *, list_transform(f, lambda text: try_cast(nullif(text, 'NaN') AS DOUBLE)) AS n
    FROM judged_lines
    WHERE landing = 'tracks' AND reason IS NULL
)
