-- uses: staged_rows
SELECT * REPLACE (_meta_dt = max(_meta_dt) OVER post AS _meta_is_current,
                  _meta_dt = min(_meta_dt) OVER post AS _meta_is_original)
FROM staged_rows
WINDOW post AS (PARTITION BY post_id)
