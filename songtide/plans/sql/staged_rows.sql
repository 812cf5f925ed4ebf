-- The row that each landed post and day is loaded as.
-- uses: line_pairs
SELECT * FROM line_pairs
QUALIFY row_number() OVER (
    PARTITION BY post_id, _meta_dt ORDER BY score DESC, is_found DESC, line_pairs) = 1
