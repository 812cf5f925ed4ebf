-- uses: detail_response_flatten
SELECT track_id, count(*) AS attempts, timezone('UTC', max(requested_at)) AS last_requested_at,
       if(EXISTS (FROM detail_response_flatten WHERE track_id = asked.track_id),
          'features', 'details') AS missing
FROM (
    SELECT requested_at, unnest(string_split(track_ids, ',')) AS track_id FROM detail_responses
) asked
ANTI JOIN (
    FROM detail_response_flatten
    WHERE coalesce(danceability, energy, valence, tempo, loudness, speechiness, instrumentalness,
                   acousticness, liveness) IS NOT NULL
) USING (track_id)
WHERE track_id <> ''
GROUP BY track_id
