WITH places AS (
    SELECT city_id, station_id, first(coordinates ORDER BY n DESC, latitude, longitude) AS coordinates
    FROM (SELECT city_id, station_id, coordinates, latitude, longitude, count(*) AS n FROM ends GROUP BY ALL)
    WHERE abs(latitude) + abs(longitude) > 0
    GROUP BY ALL
),
hotspots AS (
    SELECT city_id, side, hour, coordinates,
           row_number() OVER (PARTITION BY city_id, side, hour ORDER BY count(*) DESC, station_id) AS n
    FROM (SELECT city_id, side, hour, station_id FROM timed_ends)
    JOIN places USING (city_id, station_id)
    GROUP BY city_id, side, hour, station_id, coordinates
)
SELECT *, '/trip/v1/driving/' || waypoints || '?source=first' AS request
FROM (
    SELECT city_id, side, hour, count(*) AS stops,
           any_value(depot_lon_lat) || ';' || string_agg(coordinates, ';' ORDER BY n) AS waypoints
    FROM hotspots
    JOIN depots USING (city_id)
    WHERE n <= 10
    GROUP BY ALL
)
