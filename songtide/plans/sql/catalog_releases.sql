-- The catalog's tracks with their normalised names, which are null if blank.
SELECT id, popularity, duration_ms,
       nullif(lower(trim(regexp_replace(artists[1].name, '[ \t-\r]+', ' ', 'g'), ' ')), '')
           AS artist_key,
       nullif(lower(trim(regexp_replace(name, '[ \t-\r]+', ' ', 'g'), ' ')), '') AS track_key
FROM catalog_tracks
