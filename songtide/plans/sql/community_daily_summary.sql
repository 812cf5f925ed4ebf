WITH listed AS (
    SELECT subreddit, _meta_dt, max(score) AS score, bool_or(is_parsed) AS parsed,
           bool_or(is_found) AS found, list(track_id) AS track_ids,
           min(_meta_dt) OVER (PARTITION BY post_id) AS first_dt
    FROM post_master
    GROUP BY subreddit, _meta_dt, post_id
)
SELECT subreddit, _meta_dt, count(*) AS posts, count(*) FILTER (parsed) AS parsed_posts,
       count(*) FILTER (found) AS found_posts, count(*) FILTER (first_dt = _meta_dt) AS new_posts,
       list_unique(flatten(list(track_ids)))::BIGINT AS tracks, sum(score)::BIGINT AS total_score,
       median(score::DOUBLE) AS median_score, found_posts / posts AS found_rate
FROM listed
GROUP BY subreddit, _meta_dt
