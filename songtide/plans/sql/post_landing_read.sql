-- uses: judged_lines
SELECT dt, sub, f[1] AS post_id, f[2] AS title, f[3] AS subreddit,
       try_cast(f[4] AS BIGINT) AS score, try_cast(f[5] AS DOUBLE) AS upvote_ratio,
       f[6] AS artist, f[7] AS track
FROM judged_lines
WHERE landing = 'posts' AND reason IS NULL
