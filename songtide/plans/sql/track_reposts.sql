SELECT *, lag(post_id) OVER postings AS previous_post_id,
       lag(peak_score) OVER postings AS previous_peak_score,
       (first_dt - lag(first_dt) OVER postings)::INTEGER AS days_since
FROM (SELECT subreddit, track_id, post_id, min(_meta_dt) AS first_dt, max(score) AS peak_score
      FROM post_master
      WHERE track_id IS NOT NULL
      GROUP BY ALL)
WINDOW postings AS (PARTITION BY subreddit, track_id ORDER BY first_dt, post_id)
QUALIFY days_since <= 30
