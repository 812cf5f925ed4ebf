WITH arrivals AS (
    SELECT subreddit, track_id, min(_meta_dt) AS first_dt, max(score) AS score,
           min(min(_meta_dt)) OVER (PARTITION BY track_id) AS debut
    FROM post_master
    WHERE track_id IS NOT NULL AND _meta_dt <= DATE '2024-03-31'
    GROUP BY subreddit, track_id
    QUALIFY first_dt >= DATE '2024-03-25'
)
SELECT subreddit, count(track_id) AS new_tracks,
       count(*) FILTER (debut >= DATE '2024-03-25') AS first_anywhere,
       list(track_id ORDER BY score DESC, track_id)[:least(new_tracks, 5)] AS top_track_ids,
       list(score ORDER BY score DESC, track_id)[:least(new_tracks, 5)] AS top_scores
FROM (SELECT DISTINCT subreddit FROM post_master
      WHERE _meta_dt BETWEEN DATE '2024-03-25' AND DATE '2024-03-31')
LEFT JOIN arrivals USING (subreddit)
GROUP BY subreddit
