-- uses: post_landing_read
SELECT *, (gap_end - gap_start + 1)::INTEGER AS missing_days,
       (SELECT count(DISTINCT dt) FROM post_landing_read
        WHERE sub = gaps.subreddit AND dt BETWEEN gap_start AND gap_end)::INTEGER AS landed_days
FROM (
    SELECT subreddit, _meta_dt + 1 AS gap_start,
           lead(_meta_dt) OVER (PARTITION BY subreddit ORDER BY _meta_dt) - 1 AS gap_end
    FROM (SELECT DISTINCT subreddit, _meta_dt FROM post_master)
) gaps
WHERE gap_start <= gap_end
