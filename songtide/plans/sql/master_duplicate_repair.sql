SELECT * REPLACE (_meta_dt = max(_meta_dt) OVER post AS _meta_is_current,
                  _meta_dt = min(_meta_dt) OVER post AS _meta_is_original)
FROM (
    SELECT *, count(*) OVER (PARTITION BY post_id, _meta_dt) AS copies
    FROM post_master
    QUALIFY row_number() OVER (
        PARTITION BY post_id, _meta_dt ORDER BY score DESC, is_found DESC, post_master) = 1
)
WINDOW post AS (PARTITION BY post_id)
QUALIFY max(copies) OVER post > 1
