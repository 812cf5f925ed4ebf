WITH credits AS (
    SELECT artist_name AS artist, true AS leads, post_id, subreddit, score FROM post_master
    UNION ALL
    SELECT unnest(supporting_artists), false, post_id, subreddit, score FROM post_master
), votes AS (
    SELECT artist, sum(score)::BIGINT AS points
    FROM (SELECT artist, post_id, max(score) AS score FROM credits GROUP BY ALL)
    WHERE artist <> ''
    GROUP BY artist
)
SELECT artist, count(DISTINCT post_id) FILTER (leads) AS lead_posts,
       count(DISTINCT post_id) FILTER (NOT leads) AS supporting_posts,
       count(DISTINCT subreddit) AS communities, points, rank() OVER (ORDER BY points DESC) AS place
FROM credits JOIN votes USING (artist)
GROUP BY artist, points
