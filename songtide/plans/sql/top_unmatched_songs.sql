WITH songs AS (
    SELECT lower(trim(regexp_replace(parsed_artist, '[ \t-\r]+', ' ', 'g'), ' ')) AS artist,
           lower(trim(regexp_replace(parsed_track, '[ \t-\r]+', ' ', 'g'), ' ')) AS track,
           count(DISTINCT post_id) AS posts, count(DISTINCT subreddit) AS communities,
           max(score) AS best_score, max(_meta_dt) AS last_dt
    FROM post_master
    GROUP BY artist, track
    HAVING artist <> '' AND track <> '' AND NOT bool_or(is_found)
)
SELECT row_number() OVER (ORDER BY posts DESC, best_score DESC, artist, track)::INTEGER AS place, *
FROM songs
QUALIFY place <= 100
