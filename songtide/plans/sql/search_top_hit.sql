SELECT request_id,
       if(json_type(response, '$.tracks.items[0].id') IN ('OBJECT', 'ARRAY'),
          NULL, response ->> '$.tracks.items[0].id') AS track_id,
       if(json_type(response, '$.error.status') IN ('BIGINT', 'UBIGINT'),
          try_cast(response ->> '$.error.status' AS INTEGER), NULL) AS error_status,
       CASE WHEN response IS NULL THEN 'malformed' WHEN track_id IS NOT NULL THEN 'found'
            WHEN error_status IS NOT NULL THEN 'error' ELSE 'no_hit' END AS outcome
FROM (
    SELECT request_id, try_cast(response_json AS JSON) AS parsed,
           if(json_type(parsed) = 'OBJECT', parsed, NULL) AS response
    FROM search_responses
)
