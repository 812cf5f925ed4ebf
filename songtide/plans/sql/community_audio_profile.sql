-- uses: feature_values
WITH by_community AS (
    SELECT subreddit, feature, track_id, max(value) AS value FROM feature_values
    WHERE track_id IS NOT NULL
    GROUP BY ALL
), overall AS (
    SELECT feature, avg(value) AS overall_mean
    FROM (SELECT feature, track_id, max(value) AS value FROM by_community GROUP BY ALL)
    GROUP BY ALL
)
SELECT subreddit, feature, count(*) AS tracks, avg(value) AS mean_value,
       stddev_pop(value) AS stddev_value, min(value) AS min_value, max(value) AS max_value,
       overall_mean
FROM by_community JOIN overall USING (feature)
GROUP BY ALL
