SELECT city_id, side, station_id, station_name, hour, count(*) AS trips
FROM timed_ends
WHERE station_name IS NOT NULL
GROUP BY ALL
