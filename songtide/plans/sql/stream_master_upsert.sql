-- uses: staged_rows
SELECT * REPLACE (_meta_dt = max(_meta_dt) OVER post AS _meta_is_current,
                  _meta_dt = min(_meta_dt) OVER post AS _meta_is_original)
FROM (FROM post_master ANTI JOIN staged_rows USING (post_id, _meta_dt) UNION ALL FROM staged_rows)
SEMI JOIN staged_rows USING (post_id)
WINDOW post AS (PARTITION BY post_id)
UNION ALL
FROM post_master ANTI JOIN staged_rows USING (post_id)
