-- uses: title_names
SELECT DISTINCT post_id, title, artist, track
FROM hot_listings LEFT JOIN title_names USING (title)
WHERE title IS NOT NULL
