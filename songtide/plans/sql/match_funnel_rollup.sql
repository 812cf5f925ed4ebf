SELECT ['community_month', 'community', 'month', 'all'][grouping(community, period) + 1] AS level,
       coalesce(community, '*') AS subreddit, coalesce(period, '*') AS month,
       count(DISTINCT post_id) AS posts, count(DISTINCT post_id) FILTER (is_parsed) AS parsed,
       count(DISTINCT post_id) FILTER (parsed_artist || parsed_track IS NOT NULL) AS searched,
       count(DISTINCT post_id) FILTER (is_found) AS found,
       parsed / posts AS parse_rate, found / nullif(searched, 0) AS hit_rate
FROM (SELECT *, subreddit AS community, strftime(_meta_dt, '%Y-%m') AS period FROM post_master)
GROUP BY CUBE (community, period)
HAVING posts > 0
