SELECT track_id, subreddit, first_dt, (row_number() OVER arrivals)::INTEGER AS arrival_no,
       first_value(subreddit) OVER arrivals AS origin,
       (first_dt - first_value(first_dt) OVER arrivals)::INTEGER AS days_after_origin,
       count(*) OVER (PARTITION BY track_id) AS communities
FROM (SELECT track_id, subreddit, min(_meta_dt) AS first_dt FROM post_master GROUP BY ALL)
WHERE track_id IS NOT NULL
WINDOW arrivals AS (PARTITION BY track_id ORDER BY first_dt, subreddit)
QUALIFY communities > 1
