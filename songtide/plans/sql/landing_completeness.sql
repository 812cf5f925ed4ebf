-- uses: post_landing_read, track_landing_read
SELECT dt, sub, count(*) AS posts, count(*) FILTER (has_track) AS looked_up,
       count(*) FILTER (is_stored) AS loaded,
       CASE WHEN looked_up < posts THEN 'lookup' WHEN loaded < posts THEN 'load'
            ELSE 'none' END AS next_step
FROM (
    SELECT DISTINCT dt, sub, post_id,
           EXISTS (FROM track_landing_read t
                   WHERE t.dt = p.dt AND t.sub = p.sub AND t.post_id = p.post_id) AS has_track,
           EXISTS (FROM post_master m
                   WHERE m._meta_dt = p.dt AND m.post_id = p.post_id) AS is_stored
    FROM post_landing_read p
)
GROUP BY dt, sub
