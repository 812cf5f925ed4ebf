-- uses: catalog_releases
WITH steps AS (
    SELECT *, coalesce(artist_key IS NOT NULL AND track_key IS NOT NULL AND duration_ms
                  - lag(duration_ms) OVER (
                        PARTITION BY artist_key, track_key ORDER BY duration_ms, id) <= 2000,
                  false) AS is_linked
    FROM catalog_releases
), numbered AS (
    SELECT *, count(*) FILTER (NOT is_linked) OVER (
                  PARTITION BY artist_key, track_key ORDER BY duration_ms, id) AS recording
    FROM steps
)
SELECT id AS track_id,
       first_value(id) OVER (PARTITION BY artist_key, track_key, recording
                             ORDER BY popularity DESC NULLS LAST, id) AS canonical_id,
       count(*) OVER (PARTITION BY artist_key, track_key, recording) AS group_size
FROM numbered
