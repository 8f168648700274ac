SELECT *, row_number() OVER (PARTITION BY city_id ORDER BY detour DESC, from_id, to_id) - 1 AS position
FROM (
    SELECT city_id, from_id, to_id, n AS trips, distance_m / 1000 AS road_km, km AS straight_km, road_km / km AS detour
    FROM (SELECT city_id, start_station_id AS from_id, end_station_id AS to_id, count(*) AS n FROM trips GROUP BY ALL)
    JOIN entry_distances USING (from_id, to_id)
    JOIN (SELECT DISTINCT * FROM road_legs) USING (from_id, to_id)
    WHERE distance_m IS NOT NULL AND km >= 0.1
)
