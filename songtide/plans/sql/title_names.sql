-- The artist and track of each listed title, as it is and with tabs and line ends as blanks.
WITH titles AS (
    SELECT title FROM hot_listings
    UNION
    SELECT regexp_replace(title, '[\t\r\n]', ' ', 'g') FROM hot_listings
), halves AS (
    SELECT title, instr(title, '-') AS dash,
           if(starts_with(title, '['), instr(title, ']') + 2, 1) AS start,
           substring(title, start, greatest(dash - start, 0)) AS credits,
           regexp_replace(substring(title, dash + 1), '\([^(]*$', '') AS name
    FROM titles
    WHERE contains(title, '-') AND lower(left(title, 12)) <> '[discussion]'
)
SELECT title, nullif(split_part(credits, 'ft.', 1), '') AS artist,
       nullif(CASE instr(name, '[') WHEN 0 THEN name WHEN 1 THEN left(name, -1)
                   ELSE left(name, instr(name, '[') - 2) END, '') AS track
FROM halves
