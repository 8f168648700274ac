WITH undocked AS (
    SELECT DISTINCT trip_id, received_at, side, raw_latitude AS lat, raw_longitude AS lon
    FROM ends
    WHERE station_id IS NULL AND raw_latitude + raw_longitude IS NOT NULL
), nearest AS (
    SELECT trip_id, received_at, side, station_id,
           2 * 6371008.8 * asin(least(1, sqrt(sin(radians(latitude - lat) / 2) ^ 2
               + cos(radians(lat)) * cos(radians(latitude)) * sin(radians(longitude - lon) / 2) ^ 2))) AS distance_m
    FROM undocked, entries
    WHERE distance_m <= 250
    QUALIFY row_number() OVER (PARTITION BY trip_id, received_at, side ORDER BY distance_m, station_id) = 1
)
SELECT trip_id, received_at, side, station_id, distance_m
FROM undocked
LEFT JOIN nearest USING (trip_id, received_at, side)
