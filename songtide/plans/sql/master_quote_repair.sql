SELECT post_id, _meta_dt, fixed[1] AS title, fixed[2] AS parsed_artist, fixed[3] AS parsed_track,
       fixed[4] AS track_name, fixed[5] AS album_name,
       len(list_filter(range(1, 6), lambda i: fixed[i] <> texts[i]))::INTEGER AS values_fixed
FROM (
    SELECT post_id, _meta_dt, [title, parsed_artist, parsed_track, track_name, album_name] AS texts,
           list_transform(texts, lambda text: if(
               text LIKE '"%"%"' AND NOT contains(replace(text[2:-2], '""', ''), '"'),
               replace(text[2:-2], '""', '"'), text)) AS fixed
    FROM post_master
)
WHERE values_fixed > 0
