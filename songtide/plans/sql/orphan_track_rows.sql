-- uses: post_landing_read, track_landing_read
WITH orphans AS (
    SELECT dt, sub, post_id, count(*) AS line_count, min(track_id) AS track_id
    FROM track_landing_read ANTI JOIN post_landing_read USING (dt, sub, post_id)
    GROUP BY ALL
), waiting AS (
    SELECT DISTINCT dt + 1 AS dt, sub, post_id, dt AS belongs_to_dt
    FROM post_landing_read ANTI JOIN track_landing_read USING (dt, sub, post_id)
)
FROM orphans LEFT JOIN waiting USING (dt, sub, post_id)
