WITH listed AS (
    SELECT subreddit, track_id, count(*) OVER (PARTITION BY subreddit) AS tracks FROM post_master
    WHERE track_id IS NOT NULL
    GROUP BY subreddit, track_id
)
SELECT a.subreddit AS community_a, b.subreddit AS community_b, a.tracks AS tracks_a,
       b.tracks AS tracks_b, count(*) AS shared_tracks,
       shared_tracks / (tracks_a + tracks_b - shared_tracks) AS jaccard
FROM listed a JOIN listed b ON a.track_id = b.track_id AND a.subreddit < b.subreddit
GROUP BY community_a, community_b, tracks_a, tracks_b
HAVING jaccard >= 0.15
