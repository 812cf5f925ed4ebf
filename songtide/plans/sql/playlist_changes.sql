-- uses: playlist_refresh_job
SELECT uri, track_id,
       CASE WHEN old_slot IS NULL THEN 'added' WHEN new_slot IS NULL THEN 'removed'
            ELSE 'moved' END AS change,
       old_slot, new_slot
FROM (SELECT uri, track_id, min(slot) AS old_slot FROM playlist_tracks GROUP BY ALL)
FULL JOIN (SELECT uri, track_id, min(slot) AS new_slot FROM playlist_refresh_job GROUP BY ALL)
USING (uri, track_id)
WHERE track_id IS NOT NULL AND old_slot IS DISTINCT FROM new_slot
