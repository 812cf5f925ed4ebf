-- The release that each pair of normalised names finds.
-- uses: catalog_releases
SELECT artist_key, track_key, first(id ORDER BY popularity DESC NULLS LAST, id) AS track_id,
       count(*) AS releases
FROM catalog_releases
GROUP BY ALL
