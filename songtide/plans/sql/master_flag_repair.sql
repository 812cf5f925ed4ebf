SELECT post_id, _meta_dt, is_last AS _meta_is_current, is_first AS _meta_is_original,
       count(*) AS rows_changed
FROM (
    SELECT *, _meta_dt = max(_meta_dt) OVER (PARTITION BY post_id) AS is_last,
           _meta_dt = min(_meta_dt) OVER (PARTITION BY post_id) AS is_first
    FROM post_master
) flagged
WHERE is_last <> flagged._meta_is_current OR is_first <> flagged._meta_is_original
GROUP BY ALL
