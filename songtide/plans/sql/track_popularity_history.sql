WITH days AS (
    SELECT track_id, _meta_dt, max(track_popularity) AS popularity FROM post_master
    WHERE track_id IS NOT NULL AND track_popularity IS NOT NULL
    GROUP BY ALL
), periods AS (
    SELECT track_id, popularity, min(_meta_dt) AS valid_from, count(*) AS days_observed
    FROM (SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY _meta_dt)
                  - row_number() OVER (PARTITION BY track_id, popularity ORDER BY _meta_dt) AS run
          FROM days)
    GROUP BY track_id, popularity, run
)
SELECT track_id, valid_from, lead(valid_from) OVER history AS valid_to, popularity,
       popularity - lag(popularity) OVER history AS change, days_observed
FROM periods
WINDOW history AS (PARTITION BY track_id ORDER BY valid_from)
