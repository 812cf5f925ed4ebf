WITH posts AS (
    SELECT * FROM post_master
    WHERE _meta_dt BETWEEN DATE '2024-03-25' AND DATE '2024-03-31' AND _meta_is_current AND is_found
    QUALIFY row_number() OVER (
        PARTITION BY subreddit, post_id
        ORDER BY _meta_dt DESC, score DESC, title, artist_name, track_name) = 1
)
SELECT subreddit,
       row_number() OVER (PARTITION BY subreddit ORDER BY score DESC, post_id)::INTEGER AS place,
       post_id, _meta_dt, title, artist_name, track_name, score
FROM posts
QUALIFY place <= 10
