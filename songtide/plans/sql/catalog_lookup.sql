-- uses: title_tracks
SELECT DISTINCT artist, track, track_id, coalesce(releases, 0) AS candidates
FROM title_tracks SEMI JOIN hot_listings USING (title)
WHERE artist IS NOT NULL AND track IS NOT NULL
