-- Every post of each day's last fetch, with its place.
WITH last_fetches AS (
    SELECT *, timezone('UTC', fetched_at)::DATE AS dt FROM hot_listings
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY dt, sub)
), posts AS (
    SELECT * FROM last_fetches
    QUALIFY row_number() OVER (PARTITION BY dt, sub, post_id
                               ORDER BY list_rank, score DESC NULLS LAST, title, upvote_ratio) = 1
)
SELECT dt, sub,
       row_number() OVER (PARTITION BY dt, sub ORDER BY list_rank, post_id)::INTEGER AS place,
       post_id, title, score, upvote_ratio
FROM posts
