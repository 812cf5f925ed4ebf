WITH posts AS (
    SELECT subreddit, first(title ORDER BY _meta_dt, title) AS opening, max(score) AS peak_score,
           bool_or(is_found) AS found
    FROM post_master
    GROUP BY subreddit, post_id
)
SELECT subreddit,
       if(opening LIKE '[%]%', lower(trim(regexp_replace(
           split_part(opening[2:], ']', 1), '[ \t-\r]+', ' ', 'g'), ' ')), '') AS tag,
       count(*) AS posts, count(*) FILTER (found) AS found_posts, avg(peak_score) AS mean_peak_score
FROM posts
GROUP BY ALL
