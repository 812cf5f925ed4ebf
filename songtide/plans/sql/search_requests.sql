-- uses: post_landing_read, track_landing_read, search_top_hit
WITH needed AS (
    SELECT 'track:' || track || '%20artist:' || artist AS search_text,
           count(DISTINCT post_id) AS posts, min(dt) AS first_dt
    FROM post_landing_read ANTI JOIN track_landing_read USING (dt, sub, post_id)
    WHERE artist IS NOT NULL AND track IS NOT NULL
    GROUP BY ALL
), cached AS (
    SELECT search_text,
           first(track_id ORDER BY requested_at DESC, request_id DESC) AS cached_track_id
    FROM search_responses JOIN search_top_hit USING (request_id)
    WHERE outcome = 'found'
    GROUP BY ALL
)
FROM needed LEFT JOIN cached USING (search_text)
