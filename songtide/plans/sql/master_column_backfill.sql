SELECT post_id, _meta_dt, track_id, new_liveness AS liveness,
       new_seconds AS track_duration_seconds,
       new_liveness IS DISTINCT FROM filled.liveness
           OR new_seconds IS DISTINCT FROM filled.track_duration_seconds AS was_filled
FROM (
    SELECT m.*, coalesce(m.liveness, if(isnan(f.liveness), NULL, f.liveness)) AS new_liveness,
           coalesce(track_duration_seconds, round(duration_ms / 1000)::BIGINT) AS new_seconds
    FROM post_master m LEFT JOIN audio_features f ON f.id = m.track_id
) filled
WHERE track_id IS NOT NULL
