-- uses: staged_rows
WITH staged AS (
    SELECT post_id, _meta_dt, score AS new_score FROM staged_rows
    WHERE _meta_dt BETWEEN DATE '2024-03-31' AND DATE '2024-04-01'
), stored AS (
    SELECT post_id, _meta_dt, count(*) AS copies, max(score) AS old_score FROM post_master
    WHERE _meta_dt BETWEEN DATE '2024-03-31' AND DATE '2024-04-01'
    GROUP BY ALL
), history AS (
    SELECT post_id, count(*) AS outside FROM post_master SEMI JOIN staged USING (post_id)
    WHERE _meta_dt NOT BETWEEN DATE '2024-03-31' AND DATE '2024-04-01'
    GROUP BY ALL
)
SELECT post_id, _meta_dt,
       CASE WHEN copies IS NULL THEN 'insert' WHEN new_score IS NULL THEN 'keep'
            ELSE 'replace' END AS action,
       coalesce(copies, 0) AS stored_rows, old_score, new_score,
       coalesce(outside, 0) AS history_rows
FROM (FROM staged FULL JOIN stored USING (post_id, _meta_dt))
LEFT JOIN history USING (post_id)
