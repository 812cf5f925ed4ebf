-- The landed lines with the reason, if any, for which they cannot be used.
-- uses: landed_lines
SELECT *,
       CASE WHEN f[1] IS NULL OR (landing = 'posts' AND list_count(f[1:5]) < 5)
                THEN 'missing_required'
            WHEN landing = 'posts' AND NOT (
                regexp_full_match(f[4], '[+-]?\d+') AND try_cast(f[4] AS BIGINT) IS NOT NULL)
                THEN 'bad_number'
            WHEN len(list_filter(decimals, lambda text: (
                regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                AND isfinite(try_cast(text AS DOUBLE))) IS NOT TRUE)) > 0
                THEN 'bad_number'
       END AS reason
FROM (
    SELECT *, if(landing = 'posts', f[5:5],
                 list_filter(f[4:4] || f[10:19], lambda text: text <> 'NaN')) AS decimals
    FROM landed_lines
)
