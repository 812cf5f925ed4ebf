WITH placed AS (
    SELECT subreddit, week_start,
           row_number() OVER (PARTITION BY subreddit, week_start
                              ORDER BY sum(score) DESC, track_id)::INTEGER AS place,
           track_id, sum(score)::BIGINT AS points, count(*) AS posts
    FROM (SELECT subreddit, date_trunc('week', _meta_dt)::DATE AS week_start, track_id, post_id,
                 max(score) AS score
          FROM post_master
          WHERE track_id IS NOT NULL
          GROUP BY ALL)
    GROUP BY subreddit, week_start, track_id
)
SELECT chart.*, earlier.place AS previous_place
FROM placed chart
LEFT JOIN placed earlier ON earlier.subreddit = chart.subreddit
    AND earlier.track_id = chart.track_id AND earlier.week_start = chart.week_start - 7
WHERE chart.place <= 10
