SELECT post_id, _meta_dt, score, (_meta_dt - min(_meta_dt) OVER history)::INTEGER AS age_days,
       lag(_meta_dt) OVER history AS previous_dt, score - lag(score) OVER history AS score_change,
       score_change / (_meta_dt - previous_dt) AS change_per_day
FROM (SELECT post_id, _meta_dt, max(score) AS score FROM post_master GROUP BY ALL)
WINDOW history AS (PARTITION BY post_id ORDER BY _meta_dt)
