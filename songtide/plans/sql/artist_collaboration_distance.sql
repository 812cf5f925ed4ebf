-- uses: artist_links
WITH RECURSIVE artists AS (
    SELECT DISTINCT artist_id FROM artist_credits
), reached (artist_id, hops, via_artist_id) USING KEY (artist_id) AS (
    (SELECT artist_id, 0, NULL::VARCHAR FROM artists LEFT JOIN post_master USING (artist_id)
     GROUP BY artist_id ORDER BY count(DISTINCT post_id) DESC, artist_id LIMIT 1)
    UNION ALL
    SELECT partner, min(hops) + 1, min(artist_id) FROM reached JOIN artist_links USING (artist_id)
    WHERE partner NOT IN (SELECT artist_id FROM recurring.reached)
    GROUP BY partner
)
FROM artists LEFT JOIN reached USING (artist_id)
