WITH fresh AS (
    SELECT a_id AS from_id, b_id AS to_id, route_m, route_s, response_id
    FROM answers
    WHERE kind = 'leg' AND good_route AND a_id IS NOT NULL AND b_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY a_id, b_id ORDER BY response_id DESC) = 1
)
SELECT from_id, to_id, coalesce(route_m, distance_m) AS distance_m, coalesce(route_s, duration_s) AS duration_s,
       CASE WHEN response_id IS NULL THEN 'kept' WHEN is_stored THEN 'updated' ELSE 'inserted' END AS change,
       response_id
FROM (SELECT DISTINCT *, true AS is_stored FROM road_legs)
FULL JOIN fresh USING (from_id, to_id)
