SELECT subreddit, track_id, min(_meta_dt) AS start_dt, max(_meta_dt) AS end_dt,
       count(DISTINCT _meta_dt)::INTEGER AS streak_days, count(DISTINCT post_id) AS posts,
       max(score) AS best_score
FROM (SELECT *, _meta_dt - dense_rank() OVER (
                    PARTITION BY subreddit, track_id ORDER BY _meta_dt)::INTEGER AS streak
      FROM post_master
      WHERE track_id IS NOT NULL)
GROUP BY subreddit, track_id, streak
