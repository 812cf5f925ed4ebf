-- uses: staged_rows
WITH staged AS (
    SELECT * FROM staged_rows WHERE _meta_dt BETWEEN DATE '2024-02-12' AND DATE '2024-02-14'
)
SELECT * REPLACE (_meta_dt = max(_meta_dt) OVER post AS _meta_is_current,
                  _meta_dt = min(_meta_dt) OVER post AS _meta_is_original)
FROM (FROM post_master ANTI JOIN staged USING (post_id, _meta_dt) UNION ALL FROM staged)
SEMI JOIN staged USING (post_id)
WINDOW post AS (PARTITION BY post_id)
