SELECT city_id,
       row_number() OVER (PARTITION BY city_id ORDER BY coordinates, station_id, station_name) - 1 AS position,
       coordinates, station_id, station_name, count(*) AS trip_count
FROM ends
WHERE side = 'start' AND station_id IS NOT NULL AND station_name IS NOT NULL
GROUP BY city_id, coordinates, station_id, station_name
