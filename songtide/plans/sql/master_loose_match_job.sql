-- uses: fuzzy_catalog_match, catalog_releases, track_dimension
WITH unfound AS (
    SELECT m.*, f.track_id AS near_id, f.distance
    FROM post_master m
    LEFT JOIN fuzzy_catalog_match f
      ON artist = lower(trim(regexp_replace(parsed_artist, '[ \t-\r]+', ' ', 'g'), ' '))
     AND track = lower(trim(regexp_replace(parsed_track, '[ \t-\r]+', ' ', 'g'), ' '))
    WHERE NOT is_found AND parsed_artist IS NOT NULL AND parsed_track IS NOT NULL
), titles AS (
    SELECT DISTINCT title, regexp_extract_all(lower(title), '[\p{L}\p{M}\p{N}]+') AS said
    FROM unfound WHERE near_id IS NULL
), names AS (
    SELECT id, popularity,
           list_distinct(regexp_extract_all(artist_key, '[\p{L}\p{M}\p{N}]+')) AS artist_words,
           list_distinct(regexp_extract_all(track_key, '[\p{L}\p{M}\p{N}]+')) AS track_words
    FROM catalog_releases
), covered AS (
    SELECT title, id AS covered_id,
           len(list_intersect(said, artist_words || track_words))
               / list_unique(artist_words || track_words) AS coverage,
           len(list_intersect(said, artist_words)) AS of_artist,
           len(list_intersect(said, track_words)) AS of_track
    FROM titles, names
    WHERE 2 * of_artist > len(artist_words) AND 2 * of_track > len(track_words)
    QUALIFY row_number() OVER (PARTITION BY title
        ORDER BY coverage DESC, of_artist + of_track DESC, popularity DESC NULLS LAST, id) = 1
)
SELECT post_id, subreddit, title, score, upvote_ratio, parsed_track, parsed_artist, is_parsed,
       true AS is_found, d.track_id, d.track_name, d.track_popularity, d.album_id, d.album_name,
       d.artist_id, d.artist_name, d.supporting_artists, d.danceability, d.energy, d.valence,
       d.tempo, d.loudness, d.speechiness, d.instrumentalness, d.acousticness, d.liveness,
       round(d.duration_ms / 1000)::BIGINT AS track_duration_seconds,
       _meta_dt, _meta_is_current, _meta_is_original,
       if(near_id IS NULL, 'search', 'fuzzy') AS match_method,
       coalesce(distance, coverage) AS match_score
FROM unfound
LEFT JOIN covered USING (title)
JOIN track_dimension d ON d.track_id = coalesce(near_id, covered_id)
