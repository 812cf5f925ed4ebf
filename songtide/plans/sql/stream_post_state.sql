SELECT post_id, sub, timezone('UTC', min(fetched_at) OVER post) AS first_seen,
       timezone('UTC', fetched_at) AS last_seen, min(list_rank) OVER post AS best_rank,
       max(score) OVER post AS peak_score, list_rank AS last_rank, score AS last_score
FROM hot_listings
WINDOW post AS (PARTITION BY post_id)
QUALIFY row_number() OVER (
    PARTITION BY post_id ORDER BY fetched_at DESC, list_rank, score DESC NULLS LAST, sub) = 1
