-- uses: catalog_songs
WITH songs AS (
    SELECT * FROM catalog_songs WHERE artist_key IS NOT NULL AND track_key IS NOT NULL
), weighed AS (
    SELECT *, round(1e6 * ln(1 + (SELECT count(*) FROM songs) / count(*) OVER (PARTITION BY word)))
                  AS weight
    FROM (SELECT track_id, field,
                 unnest(list_distinct(regexp_extract_all(name, '[\p{L}\p{M}\p{N}]+'))) AS word
          FROM songs UNPIVOT (name FOR field IN (artist_key, track_key)))
), terms AS (
    SELECT *, sum(weight) OVER (PARTITION BY track_id, field) AS total FROM weighed
), title_words AS (
    SELECT title,
           unnest(list_distinct(regexp_extract_all(lower(title), '[\p{L}\p{M}\p{N}]+'))) AS word
    FROM post_master
    GROUP BY title
    HAVING NOT bool_or(is_found)
), hits AS (
    SELECT title, track_id, sum(held) / 1e6 * (sum(held) / sum(total)) AS relevance
    FROM (SELECT title, track_id, field, total, sum(weight) AS held
          FROM title_words JOIN terms USING (word)
          GROUP BY ALL)
    WHERE held / total >= 0.4
    GROUP BY title, track_id
    HAVING count(*) = 2
)
SELECT title,
       row_number() OVER (
           PARTITION BY title ORDER BY relevance DESC, popularity DESC NULLS LAST, id
       )::INTEGER AS place,
       track_id, relevance,
       (SELECT avg((word IN (SELECT word FROM title_words WHERE title = hits.title))::INTEGER)
        FROM (SELECT DISTINCT word FROM terms WHERE track_id = hits.track_id)) AS coverage
FROM hits JOIN catalog_tracks ON id = track_id
QUALIFY place <= 3
