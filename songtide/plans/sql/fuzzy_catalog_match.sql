-- uses: catalog_releases
WITH missed AS (
    SELECT DISTINCT
           lower(trim(regexp_replace(parsed_artist, '[ \t-\r]+', ' ', 'g'), ' ')) AS artist,
           lower(trim(regexp_replace(parsed_track, '[ \t-\r]+', ' ', 'g'), ' ')) AS track
    FROM post_master
    WHERE NOT is_found
), pairs AS (
    -- DuckDB counts edits in bytes, of which a character has up to four.
    SELECT *, list_distinct(string_split(artist || track || artist_key || track_key, '')) AS letters
    FROM missed JOIN catalog_releases
      ON abs(length(artist) - length(artist_key)) + abs(length(track) - length(track_key)) <= 2
    WHERE artist <> '' AND track <> ''
      AND levenshtein(artist, artist_key) + levenshtein(track, track_key) <= 8
), recoded AS (
    -- Each character of a pair becomes one byte.
    SELECT *, list_transform([artist, artist_key, track, track_key], lambda text: array_to_string(
                  [chr(list_position(letters, c)) FOR c IN string_split(text, '')], '')) AS texts
    FROM pairs
)
SELECT artist, track, id AS track_id,
       (levenshtein(texts[1], texts[2]) + levenshtein(texts[3], texts[4]))::INTEGER AS distance
FROM recoded
WHERE distance <= 2
QUALIFY row_number() OVER (
    PARTITION BY artist, track ORDER BY distance, popularity DESC NULLS LAST, id) = 1
