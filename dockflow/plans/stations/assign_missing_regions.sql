WITH placed AS (
    SELECT city_id, station_id, raw_latitude AS lat, raw_longitude AS lon,
           (SELECT min(region) FROM station_regions r WHERE r.station_id = ends.station_id) AS region
    FROM ends
    WHERE station_id IS NOT NULL AND raw_latitude + raw_longitude IS NOT NULL
    GROUP BY city_id, station_id, lat, lon
    QUALIFY row_number() OVER (PARTITION BY city_id, station_id ORDER BY count(*) DESC, lat, lon) = 1
)
SELECT a.city_id, a.station_id, b.station_id AS neighbour_id,
       2 * 6371.0088 * asin(sqrt(sin(radians(b.lat - a.lat) / 2) ^ 2
           + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2)) AS km,
       b.region
FROM placed a
LEFT JOIN placed b ON b.city_id = a.city_id AND b.region IS NOT NULL
WHERE a.region IS NULL
QUALIFY row_number() OVER (PARTITION BY a.city_id, a.station_id ORDER BY km, b.station_id) = 1
