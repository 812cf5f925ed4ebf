-- uses: message_decode, landable_posts
WITH tasks AS (
    SELECT published_at::DATE AS dt, sub,
           first(post_count ORDER BY published_at DESC, message_id DESC) AS wanted
    FROM message_decode
    WHERE topic = 'post_tasks' AND status = 'valid'
    GROUP BY ALL
)
SELECT * EXCLUDE (place, wanted) FROM landable_posts JOIN tasks USING (dt, sub)
WHERE place <= wanted
