WITH places AS (
    SELECT city_id, station_id AS id, latitude AS lat, longitude AS lon FROM entries SEMI JOIN cities USING (city_id)
    UNION ALL
    SELECT city_id, depot_id, depot_latitude, depot_longitude FROM cities
), legs AS (
    SELECT city_id, a.id AS from_id, b.id AS to_id,
           1.2 * 2 * 6371008.8 * asin(sqrt(sin(radians(b.lat - a.lat) / 2) ^ 2
               + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2)) AS estimate_m
    FROM places a
    JOIN places b USING (city_id)
)
SELECT city_id, from_id, to_id,
       if(from_id = to_id, 0, coalesce(metres::DOUBLE, estimate_m)) AS distance_m,
       if(from_id = to_id, 0, coalesce(seconds::DOUBLE, estimate_m / 30000 * 3600)) AS duration_s,
       from_id <> to_id AND metres IS NULL AS is_estimated
FROM legs
LEFT JOIN drivable USING (from_id, to_id)
