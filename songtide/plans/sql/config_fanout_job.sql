WITH entries AS (
    SELECT config_id, dt, document, unnest(listed) AS entry,
           generate_subscripts(listed, 1)::INTEGER AS entry_no
    FROM (SELECT *, try_cast(config_json AS JSON) AS document,
                 json_extract(document, '$.playlists[*]') AS listed
          FROM run_configs)
), tasks AS (
    SELECT config_id, entry_no, dt,
           coalesce(document ->> 'sub', entry ->> 'sub') AS sub,
           coalesce(document ->> 'playlist', entry ->> 'playlist') AS playlist,
           coalesce(document ->> 'uri', entry ->> 'uri') AS uri,
           if(json_type(wanted) IN ('BIGINT', 'UBIGINT'), try_cast(wanted AS BIGINT), NULL)
               AS post_count
    FROM (SELECT *, if((document ->> 'post_count') IS NULL, entry, document) -> 'post_count'
                        AS wanted
          FROM entries)
)
SELECT *, to_base64(encode(json_merge_patch('{}', json_object(
              'sub', sub, 'playlist', playlist, 'uri', uri, 'post_count', post_count)))) AS payload
FROM tasks
WHERE sub <> ''
