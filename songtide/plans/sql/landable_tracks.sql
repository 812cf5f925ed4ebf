-- The catalog's tracks as a landed line gives them back.
-- uses: track_dimension
SELECT * REPLACE (
    nullif(regexp_replace(track_name, '[\t\r\n]', ' ', 'g'), '') AS track_name,
    track_popularity::DOUBLE AS track_popularity,
    nullif(regexp_replace(album_name, '[\t\r\n]', ' ', 'g'), '') AS album_name,
    nullif(regexp_replace(album_id, '[\t\r\n]', ' ', 'g'), '') AS album_id,
    nullif(regexp_replace(artist_name, '[\t\r\n]', ' ', 'g'), '') AS artist_name,
    nullif(regexp_replace(artist_id, '[\t\r\n]', ' ', 'g'), '') AS artist_id,
    nullif(regexp_replace(array_to_string(supporting_artists, ', '), '[\t\r\n]', ' ', 'g'), '')
        AS supporting_artists,
    duration_ms::DOUBLE AS duration_ms)
FROM track_dimension
