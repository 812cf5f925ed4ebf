-- Both directions of each link between artists who share a track.
-- uses: artist_credits
SELECT DISTINCT a.artist_id, b.artist_id AS partner
FROM artist_credits a JOIN artist_credits b
  ON a.track_id = b.track_id AND a.artist_id <> b.artist_id
