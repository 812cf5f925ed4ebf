-- uses: artist_links
WITH RECURSIVE reached AS (
    SELECT artist_id, artist_id AS origin FROM artist_credits
    UNION
    SELECT partner, origin FROM reached JOIN artist_links USING (artist_id) WHERE origin < partner
)
SELECT artist_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size,
       (SELECT count(*) FROM artist_links l WHERE l.artist_id = reached.artist_id) AS collaborators
FROM reached
GROUP BY artist_id
