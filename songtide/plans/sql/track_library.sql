SELECT track_id,
       first(m.track_name ORDER BY _meta_dt DESC, m.track_name, m.artist_name) AS track_name,
       first(m.artist_name ORDER BY _meta_dt DESC, m.track_name, m.artist_name) AS artist_name,
       min(_meta_dt) AS first_dt, max(_meta_dt) AS last_dt,
       first(subreddit ORDER BY _meta_dt, subreddit) AS first_community,
       count(DISTINCT post_id) AS posts, count(DISTINCT subreddit) AS communities,
       count(DISTINCT _meta_dt) AS days_listed, max(score) AS best_score
FROM post_master m
WHERE track_id IS NOT NULL
GROUP BY track_id
