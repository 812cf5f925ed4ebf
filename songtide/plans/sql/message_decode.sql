WITH messages AS (
    SELECT message_id, topic, timezone('UTC', published_at) AS published_at,
           try_cast(try(decode(from_base64(payload))) AS JSON) AS task, count(*) AS deliveries
    FROM task_messages
    GROUP BY ALL
), fields AS (
    SELECT *, if(topic = 'post_tasks', task, NULL) AS post_task,
           if(topic = 'track_tasks', task, NULL) AS track_task,
           coalesce(post_task ->> 'sub', track_task ->> 'subreddit') AS sub,
           post_task ->> 'playlist' AS playlist, post_task ->> 'uri' AS uri,
           if(json_type(post_task, 'post_count') IN ('BIGINT', 'UBIGINT'),
              try_cast(post_task ->> 'post_count' AS BIGINT), NULL) AS post_count,
           track_task ->> 'reddit_blob' AS blob_path
    FROM messages
)
SELECT message_id, topic, published_at, deliveries,
       CASE WHEN topic NOT IN ('post_tasks', 'track_tasks') THEN 'other_topic'
            WHEN json_type(task) IS DISTINCT FROM 'OBJECT' THEN 'undecodable'
            WHEN coalesce(sub, '') = '' THEN 'incomplete'
            WHEN topic = 'post_tasks' AND coalesce(post_count, -1) < 0 THEN 'incomplete'
            WHEN topic = 'track_tasks' AND coalesce(blob_path, '') = '' THEN 'incomplete'
            ELSE 'valid' END AS status,
       sub, playlist, uri, post_count, blob_path
FROM fields
