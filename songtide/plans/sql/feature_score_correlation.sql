-- uses: feature_values
WITH qualities AS (
    SELECT subreddit, post_id, feature, max(value) AS x FROM feature_values GROUP BY ALL
    UNION ALL
    SELECT subreddit, post_id, 'track_popularity', max(track_popularity) FROM post_master
    WHERE track_popularity IS NOT NULL
    GROUP BY ALL
), votes AS (
    SELECT subreddit, post_id, ln(1 + greatest(max(score), 0)) AS y FROM post_master GROUP BY ALL
)
SELECT subreddit, feature, count(*) AS posts,
       if(posts >= 3 AND count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(x, y), NULL)
           AS correlation
FROM qualities JOIN votes USING (subreddit, post_id)
GROUP BY subreddit, feature
