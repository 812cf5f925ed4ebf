WITH listings AS (
    SELECT subreddit, _meta_dt, list(DISTINCT post_id) AS posts FROM post_master GROUP BY ALL
), pairs AS (
    SELECT today.subreddit, today._meta_dt, len(today.posts) AS size, len(earlier.posts) AS before,
           len(list_intersect(today.posts, earlier.posts)) AS stayed
    FROM listings today JOIN listings earlier
      ON earlier.subreddit = today.subreddit AND earlier._meta_dt = today._meta_dt - 1
)
SELECT subreddit, _meta_dt, size - stayed AS entered, before - stayed AS dropped, stayed,
       entered / size AS turnover
FROM pairs
