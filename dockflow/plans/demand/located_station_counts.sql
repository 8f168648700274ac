SELECT city_id, week_start, side, station_id, station_name, latitude, longitude, count(*) AS trips
FROM ends
WHERE week_start IS NOT NULL AND station_id IS NOT NULL AND station_name IS NOT NULL
GROUP BY ALL
