WITH tracks AS (
    SELECT track_id,
           count(*) FILTER (posted BETWEEN '2024-03-25' AND '2024-03-31') AS recent_posts,
           count(*) FILTER (posted BETWEEN '2024-02-26' AND '2024-03-24') AS earlier_posts,
           4 * (recent_posts + 1) / (earlier_posts + 4) AS lift
    FROM (SELECT track_id, post_id, min(_meta_dt) AS posted FROM post_master GROUP BY ALL)
    WHERE track_id IS NOT NULL
    GROUP BY track_id
    HAVING recent_posts > 0
)
SELECT row_number() OVER (ORDER BY lift DESC, recent_posts DESC, track_id)::INTEGER AS place, *
FROM tracks
QUALIFY place <= 100
