-- uses: master_quote_repair, master_column_backfill, master_rematch, master_flag_repair
SELECT _meta_dt, count(*) AS stored_rows,
       (SELECT count(*) FROM master_quote_repair WHERE _meta_dt = m._meta_dt) AS quoted_rows,
       stored_rows - count(DISTINCT post_id) AS surplus_rows,
       (SELECT count(*) FROM master_column_backfill
        WHERE was_filled AND _meta_dt = m._meta_dt) AS fillable_rows,
       (SELECT count(*) FROM master_rematch WHERE _meta_dt = m._meta_dt) AS matchable_rows,
       (SELECT coalesce(sum(rows_changed), 0)::BIGINT FROM master_flag_repair
        WHERE _meta_dt = m._meta_dt) AS misflagged_rows
FROM post_master m
GROUP BY _meta_dt
