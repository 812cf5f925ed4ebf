-- Each track's distinct artists.
SELECT DISTINCT id AS track_id, artist.id AS artist_id
FROM (SELECT id, unnest(artists) AS artist FROM catalog_tracks)
WHERE artist.id IS NOT NULL
