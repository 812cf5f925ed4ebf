WITH listed AS (
    SELECT subreddit, _meta_dt, max(COLUMNS(['danceability', 'energy', 'valence', 'tempo']))
    FROM post_master
    WHERE track_id IS NOT NULL AND isfinite(COLUMNS(['danceability', 'energy', 'valence', 'tempo']))
    GROUP BY subreddit, _meta_dt, track_id
)
SELECT days.subreddit, days._meta_dt, count(*) AS track_days,
       avg(COLUMNS(['danceability', 'energy', 'valence', 'tempo']))
FROM (SELECT DISTINCT subreddit, _meta_dt FROM listed) days
JOIN listed ON listed.subreddit = days.subreddit
           AND listed._meta_dt BETWEEN days._meta_dt - 6 AND days._meta_dt
GROUP BY ALL
