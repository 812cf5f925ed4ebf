-- uses: post_daily_change
SELECT post_id, min(subreddit) AS subreddit, min(_meta_dt) AS first_dt, max(_meta_dt) AS last_dt,
       count(DISTINCT _meta_dt) AS days_listed,
       first(score ORDER BY _meta_dt, score DESC) AS first_score,
       first(score ORDER BY _meta_dt DESC, score DESC) AS last_score, max(score) AS peak_score,
       first(_meta_dt ORDER BY score DESC, _meta_dt) AS peak_dt,
       (SELECT count(*) FROM post_daily_change c
        WHERE c.post_id = m.post_id AND c._meta_dt - previous_dt > 1) AS comebacks,
       bool_or(is_found) AS ever_found
FROM post_master m
GROUP BY post_id
