-- uses: line_pairs
WITH counts AS (
    SELECT dt,
           count(*) FILTER (landing = 'posts' AND reason IS NULL) AS post_rows,
           count(*) FILTER (landing = 'tracks' AND reason IS NULL) AS track_rows,
           count(reason) FILTER (landing = 'posts') AS bad_post_lines,
           count(reason) FILTER (landing = 'tracks') AS bad_track_lines
    FROM (SELECT DISTINCT dt FROM landed_files WHERE dt IS NOT NULL)
    LEFT JOIN judged_lines USING (dt)
    GROUP BY dt
), repeats AS (
    SELECT dt, count(*) AS repeated
    FROM (SELECT _meta_dt AS dt FROM line_pairs GROUP BY _meta_dt, post_id HAVING count(*) > 1)
    GROUP BY dt
)
SELECT counts.*, coalesce(repeated, 0) AS repeated_keys,
       bad_post_lines = 0 AND bad_track_lines = 0 AND repeated IS NULL AS passes
FROM counts LEFT JOIN repeats USING (dt)
