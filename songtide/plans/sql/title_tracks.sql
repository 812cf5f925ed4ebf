-- The catalog track that each title finds.
-- uses: title_names, catalog_songs
SELECT title, artist, track, track_id, releases
FROM title_names
LEFT JOIN catalog_songs
  ON artist_key = lower(trim(regexp_replace(artist, '[ \t-\r]+', ' ', 'g'), ' '))
 AND track_key = lower(trim(regexp_replace(track, '[ \t-\r]+', ' ', 'g'), ' '))
