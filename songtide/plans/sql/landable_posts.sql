-- The placed posts that have all required values, as a landed line gives them back.
-- uses: placed_posts, title_names
SELECT dt, sub, post_id, title, regexp_replace(sub, '[\t\r\n]', ' ', 'g') AS subreddit, score,
       upvote_ratio, artist, track, place
FROM (SELECT * REPLACE (regexp_replace(post_id, '[\t\r\n]', ' ', 'g') AS post_id,
                        regexp_replace(title, '[\t\r\n]', ' ', 'g') AS title)
      FROM placed_posts)
LEFT JOIN title_names USING (title)
WHERE post_id <> '' AND title <> '' AND score IS NOT NULL AND isfinite(upvote_ratio)
