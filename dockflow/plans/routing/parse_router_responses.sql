WITH results AS (
    SELECT *, coalesce(json_array_length(doc, '$.trips'), 0) > 0 AS has_trips,
           if(has_trips, trip_m, route_m) AS metres, if(has_trips, trip_s, route_s) AS seconds,
           CASE WHEN coalesce(body, '') = '' THEN 'no_body'
                WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'invalid'
                WHEN code IS DISTINCT FROM 'Ok' THEN 'error'
                WHEN metres + seconds IS NULL THEN 'no_route'
                ELSE 'ok' END AS status
    FROM answers
)
SELECT response_id, status, code,
       CASE WHEN status = 'ok' THEN metres END AS distance_m, CASE WHEN status = 'ok' THEN seconds END AS duration_s,
       CASE WHEN status = 'ok' THEN list_filter(
           list_transform(json_extract(doc, '$.waypoints[*].waypoint_index'), lambda x: try_cast(x::VARCHAR AS INT)),
           lambda x: x IS NOT NULL
       ) END AS visit_positions
FROM results
