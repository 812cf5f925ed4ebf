-- uses: staged_rows
WITH added AS (
    SELECT * FROM staged_rows ANTI JOIN post_master USING (post_id, _meta_dt)
    WHERE _meta_dt BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
)
SELECT * REPLACE (_meta_dt = max(_meta_dt) OVER post AS _meta_is_current,
                  _meta_dt = min(_meta_dt) OVER post AS _meta_is_original)
FROM (SELECT *, false AS was_added FROM post_master SEMI JOIN added USING (post_id)
      UNION ALL
      SELECT *, true FROM added)
WINDOW post AS (PARTITION BY post_id)
