WITH numbered AS (
    SELECT track_id, row_number() OVER (ORDER BY track_id) - 1 AS skipped
    FROM (SELECT DISTINCT track_id FROM post_master)
    WHERE track_id <> '' AND NOT contains(track_id, ',')
)
SELECT track_id, skipped // 50 + 1 AS batch_no, (skipped % 50 + 1)::INTEGER AS slot,
       array_to_string(list_sort(list(track_id) OVER (PARTITION BY batch_no)), ',') AS id_list
FROM numbered
