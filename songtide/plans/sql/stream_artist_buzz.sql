-- uses: title_names
SELECT window_start, artist, count(DISTINCT post_id) AS posts, count(DISTINCT sub) AS communities
FROM (
    SELECT timezone('UTC', fetched_at)::DATE - unnest([0, 1, 2]) AS window_start, post_id, sub,
           lower(trim(regexp_replace(artist, '[ \t-\r]+', ' ', 'g'), ' ')) AS artist
    FROM hot_listings JOIN title_names USING (title)
)
WHERE artist <> ''
GROUP BY ALL
