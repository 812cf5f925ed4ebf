-- uses: config_fanout_job, landable_posts, title_tracks, landable_tracks
WITH tasks AS (
    SELECT dt, sub, first(post_count ORDER BY config_id DESC, entry_no DESC) AS wanted
    FROM config_fanout_job
    WHERE dt = DATE '2024-04-12' AND post_count >= 0
    GROUP BY ALL
), landed AS (
    SELECT post_id, sub AS subreddit, title, score, upvote_ratio, p.track AS parsed_track,
           p.artist AS parsed_artist, coalesce(p.artist, p.track) IS NOT NULL AS is_parsed,
           t.track_id IS NOT NULL AS is_found, dt AS _meta_dt,
           t.* EXCLUDE (duration_ms) REPLACE (
               track_popularity::BIGINT AS track_popularity,
               coalesce(string_split(supporting_artists, ', '), []) AS supporting_artists),
           round(duration_ms / 1000)::BIGINT AS track_duration_seconds
    FROM landable_posts p
    JOIN tasks USING (dt, sub)
    LEFT JOIN title_tracks USING (title)
    LEFT JOIN landable_tracks t USING (track_id)
    WHERE place <= wanted
), staged AS (
    SELECT * FROM landed
    QUALIFY row_number() OVER (
        PARTITION BY post_id ORDER BY score DESC, is_found DESC, subreddit) = 1
)
SELECT * REPLACE (_meta_dt = max(_meta_dt) OVER post AS _meta_is_current,
                  _meta_dt = min(_meta_dt) OVER post AS _meta_is_original)
FROM (FROM post_master ANTI JOIN staged USING (post_id, _meta_dt) UNION ALL BY NAME FROM staged)
SEMI JOIN staged USING (post_id)
WINDOW post AS (PARTITION BY post_id)
